SELECT CASE WHEN uf IS NOT NULL THEN 'state' WHEN regiao IS NOT NULL THEN 'region' ELSE 'country' END AS area_level,
       coalesce(uf, regiao, 'BR') AS area, ano, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia
FROM archived_events JOIN uf_prefixes USING (uf)
WHERE ano IS NOT NULL
GROUP BY ROLLUP (regiao, uf), ROLLUP (ano)
HAVING count(*) > 0
