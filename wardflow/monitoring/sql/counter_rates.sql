WITH steps AS (
    SELECT *, epoch_us(ts) AS until, lag(epoch_us(ts)) OVER series AS since,
           sample_value - lag(sample_value) OVER series AS step,
           if(metric = 'kafka_jvm_gc_collectioncount', 300, 60) * 1000000 AS lookback
    FROM metric_points
    WHERE metric = 'kafka_jvm_gc_collectioncount'
       OR metric SIMILAR TO 'kafka_server_broker_topic_metrics_(messagesin|bytesin|bytesout)persec'
    WINDOW series AS (PARTITION BY metric, label_text ORDER BY ts)
)
SELECT point.metric, point.label_text, point.ts,
       sum(if(part.step < 0, part.sample_value, part.step)) / (sum(part.until - part.since) / 1e6) AS rate
FROM steps point
JOIN steps part ON part.metric = point.metric AND part.label_text = point.label_text
                AND part.since >= point.until - point.lookback AND part.until <= point.until
GROUP BY ALL
