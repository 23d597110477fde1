SELECT uf, janela_inicio, janela_fim, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor
FROM windowed_events
WHERE epoch(janela_inicio) % 60 = 0
  AND janela_fim <= (SELECT max(kafka_timestamp) - INTERVAL 2 MINUTES FROM windowed_events)
GROUP BY ALL
