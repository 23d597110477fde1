SELECT uf, ano, mes, fonte, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia
FROM layered_events
GROUP BY ALL
