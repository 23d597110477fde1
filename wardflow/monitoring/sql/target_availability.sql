WITH judged AS (
    SELECT label_text, sample_value <> 0 AS is_up,
           sample_value = 0 AND lag(sample_value, 1, 1) OVER (PARTITION BY label_text ORDER BY ts) <> 0 AS fails,
           epoch_us(coalesce(min(ts) FILTER (sample_value <> 0) OVER onward, max(ts) OVER onward))
               - epoch_us(ts) AS wait
    FROM metric_points
    WHERE metric = 'up'
    WINDOW onward AS (PARTITION BY label_text ORDER BY ts DESC)
)
SELECT label_text, count(*) AS points, avg(is_up::INT) AS availability, count(*) FILTER (fails) AS outages,
       max(wait) / 1e6 AS longest_outage_seconds
FROM judged
GROUP BY ALL
