SELECT uf,
       CASE WHEN home_uf IS NOT NULL THEN 'residence' WHEN uf IS NOT NULL THEN 'facility' ELSE 'none' END AS basis,
       count(*) AS admissions, count(t_munic_res) FILTER (home_uf IS NULL) AS unknown_residence
FROM clean_aih
GROUP BY ALL
