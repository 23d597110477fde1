-- Admissions with a patient and two dates in the right order.
SELECT d_nasc AS birth_date, sex AS sexo, t_cep AS cep, t_cnes AS cnes, t_n_aih AS n_aih,
       d_dt_inter AS admitted, d_dt_saida AS discharged, obito
FROM clean_aih
WHERE d_nasc IS NOT NULL AND sex IS NOT NULL AND regexp_full_match(t_cep, '[0-9]{8}') AND t_cep <> '99999999'
  AND d_dt_inter <= d_dt_saida
