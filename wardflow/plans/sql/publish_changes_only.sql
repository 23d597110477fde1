WITH archived_numbers AS (
    SELECT regexp_replace(raw_aih.n_aih, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM master_events
)
SELECT DISTINCT id, n_aih, uf,
       CASE WHEN regexp_matches(t_n_aih, '[^0]') AND t_n_aih IN (FROM archived_numbers) THEN 'changed'
            ELSE 'new' END AS change_kind
FROM identified_aih ANTI JOIN master_events USING (id)
