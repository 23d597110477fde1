WITH nested AS (
    SELECT kafka_partition, kafka_offset, id, raw_val_tot,
           CASE WHEN uf IS NULL THEN 'missing_state'
                WHEN cid_principal IS NULL THEN 'missing_diagnosis'
                ELSE 'invalid_amount' END AS reason,
           doc ->> '$.raw_aih.munic_res' AS code_home,
           doc ->> '$.raw_aih.munic_mov' AS code_treated,
           doc ->> '$.raw_aih.diag_princ' AS code_diagnosis
    FROM topic_events
    WHERE NOT is_valid
), trimmed AS (
    SELECT *,
           nullif(regexp_replace(COLUMNS('^code_(.*)'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
                  '') AS 't_\1'
    FROM nested
)
SELECT kafka_partition, kafka_offset, reason, id, coalesce(home.uf, treated.uf) AS uf, t_diagnosis AS cid_principal,
       coalesce(raw_val_tot, 0) AS valor_aih
FROM trimmed
LEFT JOIN uf_prefixes home ON home.prefixo = left(t_home, 2)
LEFT JOIN uf_prefixes treated ON treated.prefixo = left(t_treated, 2)
WHERE coalesce(home.uf, treated.uf) IS NOT NULL AND t_diagnosis IS NOT NULL AND coalesce(raw_val_tot, 0) >= 0
