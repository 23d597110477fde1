SELECT ano_cmpt, count(*) AS row_count,
       count(*) FILTER (d_dt_inter IS NULL) AS bad_admission_date,
       count(*) FILTER (d_dt_saida IS NULL) AS bad_discharge_date,
       count(*) FILTER (d_dt_saida < d_dt_inter) AS reversed_dates,
       count(*) FILTER (uf IS NULL) AS no_state,
       count(*) FILTER (t_diag_princ IS NULL) AS no_diagnosis,
       count(*) FILTER (sex IS NULL) AS no_sex,
       count(*) FILTER (idade IS NULL) AS no_age,
       count(*) FILTER (val_tot IS NULL) AS no_amount,
       count(*) FILTER (val_tot < 0) AS negative_amount,
       count(*) FILTER (val_sh + val_sp <> val_tot) AS amount_mismatch
FROM clean_aih
GROUP BY ALL
