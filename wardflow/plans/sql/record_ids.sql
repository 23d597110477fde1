SELECT id, n_aih, count(*) AS copies FROM identified_aih GROUP BY ALL
