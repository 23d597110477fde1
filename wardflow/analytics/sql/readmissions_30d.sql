WITH judged AS (
    SELECT *, EXISTS (FROM patient_stays other
                      WHERE (other.birth_date, other.sexo, other.cep) = (this.birth_date, this.sexo, this.cep)
                        AND other.admitted - this.discharged BETWEEN 2 AND 30) AS comes_back
    FROM patient_stays this
    WHERE NOT fatal
)
SELECT cnes, year(discharged)::INT AS ano, count(*) AS discharges, count(*) FILTER (comes_back) AS readmitted,
       avg(comes_back::INT) AS readmission_rate
FROM judged
GROUP BY ALL
