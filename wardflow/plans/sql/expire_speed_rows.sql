SELECT * EXCLUDE (internacoes_por_cid)
FROM stored_speed_view
WHERE processado_em > TIMESTAMPTZ '2025-09-04 00:00:00+00' - INTERVAL 604800 SECONDS
