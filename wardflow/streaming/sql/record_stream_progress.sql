WITH fresh AS (
    SELECT 'speed' AS tipo_processamento, TIMESTAMPTZ '2025-09-04 00:00:00+00' AS ultima_execucao,
           max(reached) AS offset_kafka, 'sucesso' AS status,
           string_agg(kafka_partition || ':' || reached, ',' ORDER BY kafka_partition) AS detalhes
    FROM (SELECT kafka_partition, max(kafka_offset) AS reached FROM topic_messages GROUP BY ALL)
    HAVING count(*) > 0
)
SELECT * FROM run_ledger ANTI JOIN fresh USING (tipo_processamento)
UNION ALL
SELECT * FROM fresh
