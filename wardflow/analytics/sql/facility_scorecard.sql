WITH counted AS (
    SELECT *, count(t_diag_princ) OVER (PARTITION BY t_cnes, ano_cmpt, t_diag_princ) AS same_diagnosis
    FROM clean_aih
    WHERE t_cnes IS NOT NULL
)
SELECT t_cnes AS cnes, ano_cmpt, count(*) AS admissions, count(*) FILTER (obito) AS deaths,
       count(*) FILTER (infehosp = 1) AS infections, count(*) FILTER (t_proc_solic <> t_proc_rea) AS procedure_changes,
       sum(valor_aih) AS total_valor, median(dias_permanencia) FILTER (d_dt_inter <= d_dt_saida) AS median_stay,
       count(DISTINCT t_munic_res) AS municipalities,
       first(t_diag_princ ORDER BY same_diagnosis DESC, t_diag_princ) AS top_diagnosis
FROM counted
GROUP BY t_cnes, ano_cmpt
