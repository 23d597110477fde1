-- Topic messages and non-blank archive lines with their fields. `doc` is null where the text is malformed.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS json_line FROM topic_messages
    UNION ALL BY NAME
    SELECT * FROM archive_lines WHERE regexp_matches(json_line, '[^ \t\r\n]')
), objects AS (
    SELECT *, CASE WHEN json_valid(json_line) AND regexp_matches(json_line, '^\s*\{') THEN json_line::JSON END AS doc
    FROM texts
)
SELECT *,
       doc ->> 'id' AS id,
       doc ->> 'timestamp' AS emitido_em,
       doc ->> 'uf' AS uf,
       doc ->> 'cnes' AS cnes,
       doc ->> 'cid_principal' AS cid_principal,
       doc ->> 'cid_descricao' AS cid_descricao,
       doc ->> 'data_internacao' AS data_internacao,
       doc ->> 'source_table' AS source_table,
       doc ->> '$.raw_aih.n_aih' AS raw_n_aih,
       doc ->> '$.raw_aih.cbor' AS raw_cbor,
       TRY_CAST(regexp_extract(doc -> 'idade', '^-?\d+$') AS INT) AS idade,
       TRY_CAST(regexp_extract(doc -> 'dias_permanencia', '^-?\d+$') AS INT) AS dias_permanencia,
       TRY_CAST(regexp_extract(doc -> 'replay_sequence', '^-?\d+$') AS BIGINT) AS replay_sequence,
       TRY_CAST(regexp_extract(doc -> 'replay_cycle', '^-?\d+$') AS INT) AS replay_cycle,
       TRY_CAST(regexp_extract(doc -> 'valor_aih', '^-?\d.*') AS DOUBLE) AS valor_aih,
       TRY_CAST(regexp_extract(doc -> '$.raw_aih.val_tot', '^-?\d.*') AS DOUBLE) AS raw_val_tot,
       TRY_CAST(regexp_extract(doc -> 'obito', '^(true|false)$') AS BOOLEAN) AS obito,
       try_strptime(regexp_replace(regexp_extract(data_internacao, '^\d{4}-\d\d-\d\d'), '^0000.*', ''),
                    '%Y-%m-%d') AS admitted,
       year(admitted)::INT AS ano,
       month(admitted)::INT AS mes,
       try_strptime(regexp_replace(regexp_extract(emitido_em, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'), '^0000.*', ''),
                    '%Y-%m-%dT%H:%M:%S') AS emitted
FROM objects
