WITH fresh AS (
    SELECT uf, janela_inicio, janela_fim, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
           sum(valor_aih) AS total_valor, TIMESTAMPTZ '2025-09-04 00:00:00+00' AS processado_em
    FROM windowed_events
    GROUP BY uf, janela_inicio, janela_fim
), latest AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM stored_speed_view ANTI JOIN fresh USING (uf, janela_inicio, janela_fim)
)
SELECT uf, janela_inicio, janela_fim, latest.total_internacoes, latest.total_obitos, latest.total_valor,
       cardinality(old.internacoes_por_cid)::INT AS cid_entries, latest.processado_em
FROM latest LEFT JOIN stored_speed_view old USING (uf, janela_inicio, janela_fim)
