SELECT metric, label_text, ts, sample_value
FROM metric_points
WHERE age_seconds <= 3600
  AND (metric IN ('kafka_server_consumer_lag', 'metrics_master_aliveWorkers_Value', 'metrics_master_apps_Number')
       OR metric SIMILAR TO 'kafka_jvm_heap_memory_(used|max|committed)_bytes')
