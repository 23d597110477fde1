WITH coded AS (
    SELECT t_diag_princ AS cid_principal, secondary_codes, count(*) OVER (PARTITION BY t_diag_princ) AS with_main
    FROM clean_aih
    WHERE t_diag_princ IS NOT NULL
), pairs AS (
    SELECT *, count(*) OVER (PARTITION BY cid_secundario) AS with_secondary
    FROM (SELECT cid_principal, with_main, unnest(secondary_codes) AS cid_secundario FROM coded)
    WHERE cid_secundario <> cid_principal
)
SELECT cid_principal, cid_secundario, count(*) AS admissions, admissions / with_main AS confidence,
       confidence / (with_secondary / (SELECT count(*) FROM coded)) AS lift
FROM pairs
GROUP BY cid_principal, cid_secundario, with_main, with_secondary
HAVING count(*) >= 3
