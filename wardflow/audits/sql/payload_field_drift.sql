WITH members AS (
    SELECT kafka_timestamp, doc, unnest(json_keys(doc)) AS field_name FROM topic_events
)
SELECT field_name,
       CASE json_type(doc, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       field_name IN ('id', 'timestamp', 'uf', 'municipio_codigo', 'cnes', 'cid_principal', 'cid_descricao', 'sexo',
                      'faixa_etaria', 'idade', 'carater_internacao', 'data_internacao', 'data_alta',
                      'dias_permanencia', 'valor_aih', 'obito', 'uti', 'procedimento_principal', 'source_table',
                      'replay_sequence', 'replay_cycle', 'raw_aih') AS declared,
       count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM members
GROUP BY ALL
