SELECT kafka_partition, kafka_offset, id, emitido_em, uf, cid_principal, data_internacao, valor_aih, obito,
       source_table, replay_sequence, raw_n_aih, kafka_timestamp AS ingestao_timestamp
FROM topic_events live
ANTI JOIN master_events old ON old.id = live.id AND old.emitido_em IS NOT DISTINCT FROM live.emitido_em
WHERE id IS NOT NULL AND kafka_timestamp <= (SELECT max(ingestao_timestamp) FROM master_events)
UNION ALL
SELECT NULL, NULL, id, emitido_em, uf, cid_principal, data_internacao, valor_aih, obito,
       source_table, replay_sequence, raw_aih.n_aih, ingestao_timestamp
FROM master_events
