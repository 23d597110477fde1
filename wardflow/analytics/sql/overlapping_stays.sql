SELECT birth_date, sexo, cep, this.cnes, this.admitted, this.discharged, count(*) AS conflicts
FROM patient_stays this JOIN patient_stays other USING (birth_date, sexo, cep)
WHERE this.cnes <> other.cnes AND this.admitted < other.discharged AND other.admitted < this.discharged
GROUP BY ALL
