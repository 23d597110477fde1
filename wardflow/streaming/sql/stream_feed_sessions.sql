WITH paused AS (
    SELECT uf, kafka_timestamp, obito,
           epoch_us(kafka_timestamp) - lag(epoch_us(kafka_timestamp)) OVER (PARTITION BY uf ORDER BY kafka_timestamp)
               > 300e6 AS resumes
    FROM topic_events
    WHERE uf IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY uf ORDER BY kafka_timestamp) AS session FROM paused
)
SELECT uf, min(kafka_timestamp) AS first_ts, max(kafka_timestamp) AS last_ts, count(*) AS messages,
       count(*) FILTER (obito) AS total_obitos
FROM numbered
GROUP BY uf, session
