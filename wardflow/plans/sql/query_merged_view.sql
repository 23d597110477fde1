SELECT (row_number() OVER (ORDER BY uf, ano, mes DESC, fonte))::INT AS row_no,
       uf, ano, mes, fonte, total_internacoes, total_valor
FROM stored_merged_view
WHERE uf IN ('SP', 'RJ', 'MG') AND ano IN (2023, 2024) AND mes BETWEEN 3 AND 10
QUALIFY row_no <= 50
