WITH batched AS (
    SELECT *, (1 + 4 * (kafka_offset - min(kafka_offset) OVER log)
                   // (max(kafka_offset) OVER log - min(kafka_offset) OVER log + 1))::INT AS batch_no
    FROM topic_events
    WINDOW log AS (PARTITION BY kafka_partition)
), reached AS (
    SELECT batch_no, max(max(kafka_offset)) OVER (ORDER BY batch_no) AS offset_kafka,
           max(max(if(is_valid, epoch(kafka_timestamp), NULL)))
               OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS closed_until
    FROM batched
    GROUP BY batch_no
), placed AS (
    SELECT *, floor(epoch(kafka_timestamp) / 30) * 30 AS slot,
           [{'uf': uf, 'ends': ends} FOR ends IN [slot + 30, slot + 60]
            IF is_valid AND coalesce(ends > closed_until, true)] AS counted_in
    FROM batched JOIN reached USING (batch_no)
)
SELECT batch_no, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_rejected,
       count(*) FILTER (is_valid AND len(counted_in) = 0) AS rows_dropped_late,
       count(*) FILTER (len(counted_in) = 1) AS rows_partly_late, count(*) FILTER (len(counted_in) = 2) AS rows_on_time,
       len(list_distinct(flatten(list(counted_in)))) AS rows_written, 'sucesso' AS status, offset_kafka
FROM placed
GROUP BY batch_no, offset_kafka
