SELECT id, ano, mes, uf, valor_aih, replay_sequence, ingestao_timestamp,
       if(id IS NULL, ingestao_timestamp, min(ingestao_timestamp) OVER (PARTITION BY id)) AS first_ingested,
       if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS copies
FROM archived_events
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY ingestao_timestamp DESC, replay_sequence DESC, uf DESC, data_internacao DESC, valor_aih DESC)
