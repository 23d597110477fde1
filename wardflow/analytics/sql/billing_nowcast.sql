WITH billed AS (
    SELECT uf, year(d_dt_inter)::INT AS ano, month(d_dt_inter)::INT AS mes,
           (ano_cmpt::BIGINT - ano) * 12 + mes_cmpt - mes AS delay,
           date_diff('month', make_date(ano, mes, 1), DATE '2024-12-01') AS months_ago
    FROM clean_aih
    WHERE uf IS NOT NULL AND ano_cmpt BETWEEN 1 AND 9999 AND mes_cmpt BETWEEN 1 AND 12 AND delay BETWEEN 0 AND 12
), recent AS (
    SELECT uf, ano, mes, months_ago, count(*) FILTER (delay <= months_ago) AS reported, count(*) AS eventual
    FROM billed
    WHERE months_ago BETWEEN 0 AND 11
    GROUP BY ALL
), rated AS (
    SELECT *, (SELECT avg((delay <= recent.months_ago)::INT) FROM billed WHERE months_ago >= 12) AS completeness
    FROM recent
)
SELECT uf, ano, mes, reported, completeness, reported / nullif(completeness, 0) AS estimated, eventual
FROM rated
