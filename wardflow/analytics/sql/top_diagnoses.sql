SELECT uf, ano, (row_number() OVER (PARTITION BY uf, ano ORDER BY count(*) DESC, cid_principal))::INT AS place,
       cid_principal, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, count(*) / sum(count(*)) OVER (PARTITION BY uf, ano) AS admission_share
FROM archived_events
WHERE uf IS NOT NULL AND ano IS NOT NULL AND cid_principal IS NOT NULL
GROUP BY uf, ano, cid_principal
QUALIFY place <= 10
