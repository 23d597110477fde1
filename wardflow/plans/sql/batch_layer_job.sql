WITH fresh AS (
    SELECT uf, ano, mes, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
           sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
           TIMESTAMPTZ '2025-09-04 00:00:00+00' AS processado_em, 1 AS versao_batch
    FROM decoded_records
    WHERE file_name IS NOT NULL AND uf IS NOT NULL AND ano IS NOT NULL
    GROUP BY uf, ano, mes
), latest AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM stored_batch_view ANTI JOIN fresh USING (uf, ano, mes)
)
SELECT uf, ano, mes, latest.total_internacoes, latest.total_obitos, latest.total_valor, latest.tempo_medio_permanencia,
       cardinality(old.internacoes_por_faixa_etaria)::INT AS faixa_entries,
       cardinality(old.internacoes_por_cid)::INT AS cid_entries,
       latest.processado_em, latest.versao_batch
FROM latest LEFT JOIN stored_batch_view old USING (uf, ano, mes)
