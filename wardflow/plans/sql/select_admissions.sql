SELECT n_aih, ano_cmpt, mes_cmpt, dt_inter, dt_saida, cnes, diag_princ, val_tot
FROM aih
WHERE ano_cmpt BETWEEN 2021 AND 2023 AND dt_inter BETWEEN '20210701' AND '20230630'
