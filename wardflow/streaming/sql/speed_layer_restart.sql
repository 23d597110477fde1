WITH watermark AS (
    SELECT max(kafka_timestamp) - INTERVAL 2 MINUTES FROM windowed_events WHERE in_first_half
)
SELECT uf, janela_inicio, janela_fim, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor
FROM windowed_events
WHERE in_first_half OR coalesce(janela_fim > (FROM watermark), true)
GROUP BY ALL
