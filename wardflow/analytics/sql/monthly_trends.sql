WITH spans AS (
    SELECT this.uf, this.ano, this.mes, this.total_internacoes, other.total_internacoes AS admissions,
           (this.ano - other.ano) * 12 + this.mes - other.mes AS months_back
    FROM archived_months this JOIN archived_months other USING (uf)
    WHERE this.ano IS NOT NULL
)
SELECT uf, ano, mes, total_internacoes,
       sum(if(months_back = 1, admissions, 0))::BIGINT AS previous_month,
       sum(if(months_back = 12, admissions, 0))::BIGINT AS previous_year,
       sum(if(months_back BETWEEN 0 AND 11, admissions, 0))::BIGINT AS trailing_year,
       (total_internacoes - previous_year) / nullif(previous_year, 0) AS yearly_growth
FROM spans
GROUP BY uf, ano, mes, total_internacoes
