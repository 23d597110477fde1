WITH colored AS (
    SELECT *, CASE WHEN sample_value >= 1000 THEN 'red' WHEN sample_value >= 100 THEN 'yellow' ELSE 'green' END AS color
    FROM metric_points
    WHERE metric = 'kafka_server_consumer_lag'
)
SELECT label_text, ts, lag(color, 1, 'green') OVER (PARTITION BY label_text ORDER BY ts) AS previous_color,
       color, sample_value
FROM colored
QUALIFY color <> previous_color
