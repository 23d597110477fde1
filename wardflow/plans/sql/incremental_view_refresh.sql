SELECT uf, ano, mes, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
       count(*) FILTER (ingestao_timestamp >= TIMESTAMPTZ '2025-08-28 00:00:00+00') AS new_events
FROM archived_events
WHERE uf IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
