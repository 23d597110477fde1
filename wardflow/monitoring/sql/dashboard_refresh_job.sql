WITH steps AS (
    SELECT *, sample_value - lag(sample_value) OVER (PARTITION BY metric, label_text ORDER BY ts) AS step
    FROM metric_points
    WHERE age_seconds <= CASE
        WHEN metric = 'kafka_server_broker_topic_metrics_messagesinpersec' AND topic = 'internacoes' THEN 60
        WHEN metric SIMILAR TO 'kafka_server_broker_topic_metrics_bytes(in|out)persec' THEN 60
        WHEN metric = 'kafka_jvm_gc_collectioncount' THEN 300 END
)
SELECT metric, label_text, 'rate' AS kind,
       sum(if(step < 0, sample_value, step)) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS panel_value
FROM steps
GROUP BY metric, label_text
HAVING count(*) > 1
UNION ALL
SELECT metric, label_text, 'gauge', arg_max(sample_value, ts) * if(metric LIKE '%Mem_Value', 1048576, 1)
FROM metric_points
WHERE age_seconds <= 300
  AND (metric SIMILAR TO 'kafka_server_(consumer_lag|replica_manager_(underreplicatedpartitions|partitioncount))'
       OR metric SIMILAR TO 'kafka_jvm_heap_memory_(used|max|committed)_bytes'
       OR metric SIMILAR TO 'metrics_master_(apps_Number|(aliveWorkers|usedMem|totalMem)_Value)'
       OR metric = 'up' AND job IN ('hdfs-namenode', 'hdfs-datanode'))
GROUP BY metric, label_text
