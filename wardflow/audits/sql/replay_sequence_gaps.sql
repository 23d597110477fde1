SELECT source_table,
       lag(replay_sequence, 1, 0) OVER (PARTITION BY source_table ORDER BY replay_sequence) + 1 AS first_missing,
       replay_sequence - 1 AS last_missing, replay_sequence - first_missing AS missing_count
FROM master_events
WHERE source_table IS NOT NULL AND replay_sequence >= 1
QUALIFY missing_count > 0
