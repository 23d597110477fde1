SELECT kafka_partition, kafka_offset, kafka_timestamp, id,
       if(kafka_timestamp <= (SELECT max(ingestao_timestamp) FROM master_events), 'lost', 'pending') AS finding
FROM topic_events live
ANTI JOIN master_events old ON old.id = live.id AND old.emitido_em IS NOT DISTINCT FROM live.emitido_em
WHERE id IS NOT NULL
