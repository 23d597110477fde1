SELECT file_name, if(doc IS NULL, 'quarantine', 'table') AS sink, id, uf, cnes, idade, valor_aih, obito,
       replay_sequence, raw_n_aih, if(doc IS NULL, json_line, NULL) AS bad_line
FROM decoded_records
WHERE file_name IS NOT NULL
