WITH rated AS (
    SELECT t_cnes, obito, avg(obito::INT) OVER (PARTITION BY left(t_diag_princ, 3), faixa_etaria, sex) AS rate
    FROM clean_aih
    WHERE t_cnes IS NOT NULL
)
SELECT t_cnes AS cnes, count(*) AS admissions, count(*) FILTER (obito) AS deaths, sum(rate) AS expected_deaths,
       deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM rated
GROUP BY t_cnes
