WITH readings AS (
    FROM (VALUES (TIMESTAMPTZ '2025-09-01 00:00:00+00', false), (TIMESTAMPTZ '2025-09-08 00:00:00+00', true))
        AS readings(read_at, sees_all)
), counts AS (
    SELECT read_at, uf, janela_inicio, janela_fim, cid_principal, count(*) AS internacoes,
           max(kafka_timestamp) >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AS in_second_part
    FROM windowed_events JOIN readings ON sees_all OR kafka_timestamp < read_at
    GROUP BY ALL
), entries AS (
    SELECT * EXCLUDE (in_second_part), (sum(internacoes) OVER same_row)::BIGINT AS total_internacoes,
           if(bool_or(in_second_part) OVER same_row, TIMESTAMPTZ '2025-09-04 00:00:00+00',
              TIMESTAMPTZ '2025-09-01 00:00:00+00') AS processado_em
    FROM counts
    WINDOW same_row AS (PARTITION BY read_at, uf, janela_inicio)
    UNION ALL
    SELECT read_at, uf, janela_inicio, janela_fim,
           unnest(if(cardinality(internacoes_por_cid) > 0, map_keys(internacoes_por_cid), [NULL])),
           unnest(map_values(internacoes_por_cid)), total_internacoes, processado_em
    FROM (FROM stored_speed_view, readings) ANTI JOIN counts USING (read_at, uf, janela_inicio, janela_fim)
)
SELECT * FROM entries WHERE epoch_us(read_at) - epoch_us(processado_em) < 604800000000
