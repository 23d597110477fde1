WITH sent AS (SELECT * FROM master_events WHERE source_table = 'public.aih')
SELECT row_no + (SELECT coalesce(max(replay_sequence), 0) FROM sent) AS replay_sequence,
       1 + (SELECT coalesce(max(replay_cycle), 0) FROM sent) AS replay_cycle,
       id, uf, n_aih
FROM identified_aih
