WITH weeks AS (
    SELECT uf, left(t_diag_princ, 3) AS cid_group, date_trunc('week', d_dt_inter)::DATE AS week_start,
           count(*) AS admissions
    FROM clean_aih
    WHERE uf IS NOT NULL AND t_diag_princ IS NOT NULL AND d_dt_inter IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(sum(other.admissions), 0) / 8 AS baseline,
       this.admissions >= 5 AND this.admissions > 3 * baseline AS surge
FROM weeks this
LEFT JOIN weeks other ON other.uf = this.uf AND other.cid_group = this.cid_group
                      AND this.week_start - other.week_start BETWEEN 7 AND 56
GROUP BY this.uf, this.cid_group, this.week_start, this.admissions
