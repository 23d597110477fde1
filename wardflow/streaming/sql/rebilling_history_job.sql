WITH bills AS (
    SELECT raw_aih.n_aih AS raw_n_aih, data_internacao, id, emitted, valor_aih FROM archived_events
    UNION ALL
    SELECT raw_n_aih, data_internacao, id, emitted, valor_aih FROM topic_events
), versions AS (
    SELECT regexp_replace(raw_n_aih, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS n_aih,
           data_internacao, id, timezone('UTC', min(emitted)) AS valid_from, max(valor_aih) AS valor_aih
    FROM bills
    WHERE id IS NOT NULL AND emitted IS NOT NULL
    GROUP BY ALL
)
SELECT n_aih, data_internacao, id, (row_number() OVER stay)::INT AS version_no, valid_from,
       lead(valid_from) OVER stay AS valid_to, valor_aih, valor_aih - lag(valor_aih) OVER stay AS valor_change
FROM versions
WHERE NOT regexp_full_match(n_aih, '0*')
WINDOW stay AS (PARTITION BY n_aih, data_internacao ORDER BY valid_from, id)
