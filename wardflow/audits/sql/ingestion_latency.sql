WITH days AS (
    SELECT make_timestamp(epoch_us(ingestao_timestamp))::DATE AS ingestion_day, count(*) AS event_count,
           list_sort(list((epoch_us(ingestao_timestamp) - epoch_us(emitted)) / 1e6)) AS seconds
    FROM archived_events
    WHERE emitted IS NOT NULL
    GROUP BY 1
)
SELECT ingestion_day, event_count, len([latency FOR latency IN seconds IF latency < 0]) AS negative_count,
       seconds[(50 * event_count + 99) // 100] AS p50_seconds,
       seconds[(95 * event_count + 99) // 100] AS p95_seconds,
       seconds[(99 * event_count + 99) // 100] AS p99_seconds,
       seconds[event_count] AS max_seconds
FROM days
