SELECT uf, ano, mes,
       CASE WHEN old.uf IS NULL THEN 'missing'
            WHEN fresh.uf IS NULL THEN 'orphan'
            WHEN old.total_internacoes = fresh.total_internacoes AND old.total_obitos = fresh.total_obitos THEN 'same'
            ELSE 'outdated' END AS finding,
       old.total_internacoes AS stored_internacoes, fresh.total_internacoes AS fresh_internacoes,
       old.total_obitos AS stored_obitos, fresh.total_obitos AS fresh_obitos
FROM stored_batch_view old
FULL JOIN (SELECT * FROM archived_months WHERE uf IS NOT NULL AND ano IS NOT NULL) fresh USING (uf, ano, mes)
