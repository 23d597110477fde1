SELECT metric, label_text, ts, sample_value,
       CASE WHEN sample_value >= 1000 THEN 'red' WHEN sample_value >= 100 THEN 'yellow' ELSE 'green' END AS color,
       NULL AS status_text
FROM metric_points
WHERE metric = 'kafka_server_consumer_lag'
UNION ALL
SELECT metric, label_text, ts, sample_value, if(sample_value >= 1, 'red', 'green'),
       CASE WHEN sample_value = 0 THEN 'OK' WHEN sample_value BETWEEN 1 AND 999 THEN 'ALERTA' END
FROM metric_points
WHERE metric = 'kafka_server_replica_manager_underreplicatedpartitions'
