WITH fresh AS (
    SELECT 'batch' AS tipo_processamento, TIMESTAMPTZ '2025-09-04 00:00:00+00' AS ultima_execucao,
           (SELECT offset_kafka FROM run_ledger WHERE tipo_processamento = 'batch') AS offset_kafka,
           'sucesso' AS status,
           'Processados ' || sum(total_internacoes) || ' registros, ' || count(*) || ' agregações geradas' AS detalhes
    FROM archived_months
    HAVING count(*) > 0
)
SELECT * FROM run_ledger ANTI JOIN fresh USING (tipo_processamento)
UNION ALL
SELECT * FROM fresh
