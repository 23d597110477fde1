-- The archive with each event's admission month and emission time.
SELECT *,
       try_strptime(regexp_replace(regexp_extract(data_internacao, '^\d{4}-\d\d-\d\d'), '^0000.*', ''),
                    '%Y-%m-%d') AS admitted,
       year(admitted)::INT AS ano,
       month(admitted)::INT AS mes,
       try_strptime(regexp_replace(regexp_extract(emitido_em, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'), '^0000.*', ''),
                    '%Y-%m-%dT%H:%M:%S') AS emitted
FROM master_events
