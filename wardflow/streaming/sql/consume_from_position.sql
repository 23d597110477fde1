SELECT kafka_partition, kafka_offset, kafka_timestamp, id, uf, cnes, cid_principal, idade, dias_permanencia,
       valor_aih, obito
FROM topic_events
QUALIFY kafka_offset >= min(kafka_offset) FILTER (kafka_timestamp >= TIMESTAMPTZ '2025-09-01 00:00:00+00')
                        OVER (PARTITION BY kafka_partition)
