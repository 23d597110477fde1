SELECT used.label_text, to_timestamp(floor(epoch(used.ts) / 300) * 300) AS bucket_start, count(*) AS points,
       avg(used.sample_value / top.sample_value) AS mean_ratio, max(used.sample_value / top.sample_value) AS peak_ratio
FROM (SELECT * FROM metric_points WHERE metric = 'kafka_jvm_heap_memory_used_bytes') used
ASOF JOIN (SELECT * FROM metric_points WHERE metric = 'kafka_jvm_heap_memory_max_bytes') top
    ON used.label_text = top.label_text AND used.ts >= top.ts
WHERE if(epoch_us(used.ts) - epoch_us(top.ts) <= 300e6, top.sample_value, 0) > 0
GROUP BY ALL
