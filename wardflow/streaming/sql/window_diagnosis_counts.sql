SELECT uf, janela_inicio, janela_fim, cid_principal, count(*) AS internacoes FROM windowed_events GROUP BY ALL
