-- The offsets are those of a topic that is read in one batch. With more, the partitions interleave.
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, kafka_timestamp AS source_timestamp,
       CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN uf IS NULL THEN 'missing_state'
            WHEN cid_principal IS NULL THEN 'missing_diagnosis'
            ELSE 'invalid_amount' END AS reason,
       lower(hex(msg_key)) AS key_hex, sha1(msg_value) AS value_sha1,
       row_number() OVER (ORDER BY kafka_partition, kafka_offset) - 1 AS dead_offset
FROM topic_events
WHERE NOT is_valid
