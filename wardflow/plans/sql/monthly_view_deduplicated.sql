WITH kept AS (
    SELECT *, if(id IS NULL, 0, count(*) OVER (PARTITION BY id) - 1) AS dropped
    FROM archived_events
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY ingestao_timestamp DESC, replay_sequence DESC, uf DESC, data_internacao DESC, valor_aih DESC,
                 dias_permanencia DESC, obito DESC)
)
SELECT uf, ano, mes, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
       sum(dropped)::BIGINT AS dropped_copies
FROM kept
GROUP BY ALL
