-- One row per patient, facility and pair of dates.
SELECT birth_date, sexo, cep, cnes, admitted, discharged, bool_or(obito) AS fatal
FROM patient_rows
WHERE cnes IS NOT NULL
GROUP BY ALL
