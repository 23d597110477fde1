WITH timed AS (
    SELECT *, greatest(max(epoch_us(kafka_timestamp)) OVER earlier - epoch_us(kafka_timestamp), 0) / 1e6 AS lateness
    FROM topic_messages
    WINDOW earlier AS (PARTITION BY kafka_partition ORDER BY kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT kafka_partition, count(*) AS messages, count(*) / (SELECT count(*) FROM topic_messages) AS message_share,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) FILTER (lateness > 0) AS out_of_order, count(*) FILTER (lateness > 120) AS too_late,
       max(lateness) AS max_late_seconds
FROM timed
GROUP BY kafka_partition
