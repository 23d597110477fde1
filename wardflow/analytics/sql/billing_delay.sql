WITH counts AS (
    SELECT year(d_dt_inter)::INT AS ano, month(d_dt_inter)::INT AS mes,
           (ano_cmpt - ano) * 12 + mes_cmpt - mes AS delay_months, count(*) AS admissions
    FROM clean_aih
    WHERE d_dt_inter IS NOT NULL AND ano_cmpt BETWEEN 1 AND 9999 AND mes_cmpt BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, sum(admissions) OVER (PARTITION BY ano, mes ORDER BY delay_months)
          / sum(admissions) OVER (PARTITION BY ano, mes) AS cumulative_share
FROM counts
