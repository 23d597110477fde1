SELECT (row_number() OVER (ORDER BY uf, janela_inicio DESC, janela_fim DESC))::INT AS row_no,
       * EXCLUDE (internacoes_por_cid)
FROM stored_speed_view
QUALIFY row_no <= 500
