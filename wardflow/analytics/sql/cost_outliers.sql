WITH quartiles AS (
    SELECT procedimento_principal, list_sort(list(val_tot))[(count(*) + 3) // 4] AS q1,
           list_sort(list(val_tot))[(3 * count(*) + 3) // 4] AS q3
    FROM clean_aih
    WHERE val_tot > 0
    GROUP BY procedimento_principal
    HAVING count(*) >= 20
)
SELECT n_aih, cnes, procedimento_principal, val_tot, q1, q3
FROM clean_aih JOIN quartiles USING (procedimento_principal)
WHERE val_tot > q3 + 3 * (q3 - q1)
