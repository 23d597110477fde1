WITH fresh AS (
    SELECT *, 'batch' AS fonte, TIMESTAMPTZ '2025-09-04 00:00:00+00' AS atualizado_em
    FROM archived_months
    WHERE uf IS NOT NULL AND ano IS NOT NULL
)
SELECT * FROM stored_merged_view ANTI JOIN fresh USING (uf, ano, mes, fonte)
UNION ALL BY NAME
SELECT * FROM fresh
