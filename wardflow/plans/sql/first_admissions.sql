SELECT row_number() OVER (ORDER BY ano_cmpt, mes_cmpt, dt_inter, dt_saida, n_aih) AS row_no,
       ano_cmpt, mes_cmpt, dt_inter, dt_saida, n_aih
FROM aih
WHERE ano_cmpt >= 2020
QUALIFY row_no <= 500
