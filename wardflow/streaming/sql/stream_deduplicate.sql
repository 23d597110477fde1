SELECT id, kafka_partition, kafka_offset, kafka_timestamp, uf, valor_aih
FROM topic_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
