SELECT uf, ano, mes, faixa_etaria, count(faixa_etaria) AS internacoes
FROM archived_events
GROUP BY uf, ano, mes, faixa_etaria
QUALIFY faixa_etaria IS NOT NULL OR count(*) OVER (PARTITION BY uf, ano, mes) = 1
