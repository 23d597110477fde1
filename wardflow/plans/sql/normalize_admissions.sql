SELECT n_aih, uf, coalesce(t_munic_res, t_munic_mov) AS municipio_codigo, t_cnes AS cnes,
       t_diag_princ AS cid_principal, sex AS sexo, faixa_etaria, age AS idade,
       d_dt_inter || ' 00:00:00' AS data_internacao, d_dt_saida || ' 00:00:00' AS data_alta,
       dias_permanencia, valor_aih, obito, uti, procedimento_principal
FROM clean_aih
