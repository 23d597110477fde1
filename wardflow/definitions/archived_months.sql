-- The four totals of the archive per state and admission month, null keys included.
SELECT uf, ano, mes, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia
FROM archived_events
GROUP BY ALL
