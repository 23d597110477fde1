SELECT uf, year(d_dt_inter)::INT AS ano, faixa_etaria, sex AS sexo, count(*) AS total_internacoes,
       count(*) FILTER (obito) AS total_obitos, sum(valor_aih) AS total_valor,
       avg(dias_permanencia) AS tempo_medio_permanencia, count(*) FILTER (uti) AS total_uti
FROM clean_aih
GROUP BY ALL
