WITH streamed AS (
    SELECT * FROM topic_events WHERE uf IS NOT NULL AND ano IS NOT NULL AND emitted IS NOT NULL
), sides AS (
    SELECT uf, ano, mes, obito, valor_aih, dias_permanencia, 'batch' AS fonte
    FROM archived_events WHERE uf IS NOT NULL AND ano IS NOT NULL
    UNION ALL
    SELECT uf, ano, mes, obito, valor_aih, dias_permanencia, 'speed'
    FROM streamed WHERE coalesce(emitted > (SELECT max(emitted) FROM archived_events), true)
), fresh AS (
    SELECT uf, ano, mes, fonte, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
           sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
           TIMESTAMPTZ '2025-09-04 00:00:00+00' AS atualizado_em
    FROM sides
    GROUP BY uf, ano, mes, fonte
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM stored_merged_view ANTI JOIN fresh USING (uf, ano, mes, fonte)
WHERE fonte <> 'speed' OR NOT EXISTS (FROM streamed)
