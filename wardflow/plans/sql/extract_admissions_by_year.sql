SELECT ano_cmpt, count(*) AS row_count, count(DISTINCT aih) AS distinct_rows,
       count(*) FILTER (diag_princ = '') AS empty_diagnoses, sum(val_tot)::DOUBLE AS total_val_tot
FROM aih
GROUP BY ALL
