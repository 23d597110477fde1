WITH billed AS (
    SELECT DISTINCT t_cnes, t_n_aih, d_dt_inter, dias_permanencia
    FROM clean_aih
    WHERE t_cnes IS NOT NULL AND dias_permanencia <= 365
)
SELECT t_cnes AS cnes, d_dt_inter + passed::INT AS night, count(*) AS occupied_beds,
       count(*) FILTER (passed = 0) AS new_arrivals
FROM (SELECT *, unnest(range(dias_permanencia)) AS passed FROM billed)
GROUP BY ALL
