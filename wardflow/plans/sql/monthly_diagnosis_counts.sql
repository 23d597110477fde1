SELECT uf, ano, mes, cid_principal, count(cid_principal) AS internacoes
FROM archived_events
GROUP BY uf, ano, mes, cid_principal
QUALIFY cid_principal IS NOT NULL OR count(*) OVER (PARTITION BY uf, ano, mes) = 1
