WITH judged AS (
    SELECT *, EXISTS (FROM master_events old
                      WHERE old.id = live.id AND old.ingestao_timestamp < live.kafka_timestamp) AS seen
    FROM topic_events live
    WHERE id IS NOT NULL
)
SELECT to_timestamp(floor(epoch(kafka_timestamp) / 3600) * 3600) AS hour_start, uf, count(*) AS messages,
       count(*) FILTER (seen) AS replayed, sum(valor_aih) FILTER (NOT seen) AS fresh_valor
FROM judged
GROUP BY ALL
