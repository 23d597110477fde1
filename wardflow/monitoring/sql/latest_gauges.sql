SELECT metric, label_text, ts,
       sample_value * if(metric SIMILAR TO 'metrics_master_(used|total)Mem_Value', 1048576, 1) AS latest_value,
       ts < TIMESTAMPTZ '2025-09-03 23:54:00+00' AS stale
FROM metric_points
WHERE ts <= TIMESTAMPTZ '2025-09-03 23:59:00+00'
QUALIFY ts = max(ts) OVER (PARTITION BY metric, label_text)
