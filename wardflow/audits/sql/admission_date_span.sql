SELECT ano_cmpt, mes_cmpt, count(*) AS row_count, count(t_dt_inter) AS filled_rows,
       min(t_dt_inter) AS first_dt_inter, max(t_dt_inter) AS last_dt_inter
FROM clean_aih
GROUP BY ALL
