SELECT t_n_aih AS n_aih, count(*) AS row_count, count(DISTINCT clean_aih) AS versions,
       count(DISTINCT (dt_inter, dt_saida)) AS periods,
       CASE WHEN versions = 1 THEN 'copy' WHEN periods = 1 THEN 'rebilled' ELSE 'continued' END AS kind,
       sum(valor_aih) AS total_valor
FROM clean_aih
WHERE regexp_matches(t_n_aih, '[^0]')
GROUP BY t_n_aih
HAVING count(*) > 1
