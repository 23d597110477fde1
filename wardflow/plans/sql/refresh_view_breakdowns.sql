WITH fresh AS (
    SELECT uf, ano, mes, count(DISTINCT faixa_etaria) AS bands, count(DISTINCT cid_principal) AS diagnoses
    FROM archived_events
    WHERE uf IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
)
SELECT uf, ano, mes, total_internacoes, total_obitos, total_valor, tempo_medio_permanencia,
       coalesce(bands, cardinality(internacoes_por_faixa_etaria))::INT AS faixa_entries,
       coalesce(diagnoses, cardinality(internacoes_por_cid))::INT AS cid_entries,
       if(bands IS NULL, processado_em, TIMESTAMPTZ '2025-09-04 00:00:00+00') AS processado_em, versao_batch
FROM stored_batch_view FULL JOIN fresh USING (uf, ano, mes)
