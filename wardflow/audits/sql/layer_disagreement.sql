WITH judged AS (
    SELECT *, CASE WHEN uf IS NULL THEN 'state' WHEN cid_principal IS NULL THEN 'diagnosis'
                   WHEN valor_aih >= 0 THEN 'none' ELSE 'amount' END AS fault
    FROM archived_events
)
SELECT uf, ano, mes, count(*) AS batch_internacoes, count(*) FILTER (fault = 'none') AS speed_internacoes,
       count(*) FILTER (fault = 'state') AS missing_state, count(*) FILTER (fault = 'diagnosis') AS missing_diagnosis,
       count(*) FILTER (fault = 'amount') AS invalid_amount, count(*) FILTER (fault <> 'none' AND obito) AS obitos_gap,
       coalesce(sum(valor_aih) FILTER (fault <> 'none'), 0) AS valor_gap
FROM judged
GROUP BY ALL
