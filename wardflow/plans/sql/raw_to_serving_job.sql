SELECT uf, year(d_dt_inter)::INT AS ano, month(d_dt_inter)::INT AS mes, 'batch' AS fonte,
       count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia
FROM clean_aih
WHERE uf IS NOT NULL AND d_dt_inter IS NOT NULL
GROUP BY ALL
