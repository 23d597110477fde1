SELECT kafka_partition, kafka_offset, if(is_valid, 'good', 'dead') AS sink,
       CASE WHEN is_valid THEN NULL
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN uf IS NULL THEN 'missing_state'
            WHEN cid_principal IS NULL THEN 'missing_diagnosis'
            ELSE 'invalid_amount' END AS reason,
       if(is_valid, NULL, octet_length(msg_value))::INT AS payload_bytes
FROM topic_events
