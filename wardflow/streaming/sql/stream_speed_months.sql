WITH fresh AS (
    SELECT uf, ano, mes, 'speed' AS fonte, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
           sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
           TIMESTAMPTZ '2025-09-04 00:00:00+00' AS atualizado_em
    FROM topic_events
    WHERE emitted > TIMESTAMP '2025-08-29' AND uf IS NOT NULL AND ano IS NOT NULL
    GROUP BY uf, ano, mes
)
SELECT * FROM stored_merged_view ANTI JOIN fresh USING (uf, ano, mes, fonte)
UNION ALL
SELECT * FROM fresh
