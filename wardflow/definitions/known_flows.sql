-- Admissions between known municipalities.
SELECT t_munic_res AS munic_res, t_munic_mov AS munic_mov, count(*) AS admissions, sum(valor_aih) AS total_valor
FROM clean_aih
WHERE home_uf IS NOT NULL AND regexp_full_match(t_munic_res, '[0-9]{6}')
  AND treated_uf IS NOT NULL AND regexp_full_match(t_munic_mov, '[0-9]{6}')
GROUP BY ALL
