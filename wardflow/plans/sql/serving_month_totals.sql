SELECT uf, ano, mes, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
       count(*) FILTER (fonte = 'speed') AS speed_internacoes
FROM layered_events
GROUP BY ALL
