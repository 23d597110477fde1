SELECT row_number() OVER (ORDER BY cnes, val_tot DESC NULLS LAST, dt_inter, n_aih) AS row_no,
       cnes, val_tot, dt_inter, n_aih
FROM aih
