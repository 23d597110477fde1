-- Each valid event once for each of its two sliding windows.
SELECT *,
       to_timestamp(floor(epoch(kafka_timestamp) / 30) * 30 - back) AS janela_inicio,
       janela_inicio + INTERVAL 60 SECONDS AS janela_fim
FROM topic_events, (VALUES (0), (30)) slides(back)
WHERE is_valid
