WITH events AS (
    SELECT uf, data_internacao, obito[2]::BOOLEAN AS died, valor_aih[2]::DOUBLE AS amount, dias_permanencia[2]::INT AS stay,
           list_bool_or([pair[1] IS DISTINCT FROM pair[2] FOR pair IN [
               uf, municipio_codigo, cnes, cid_principal, sexo, faixa_etaria, idade, data_internacao, data_alta,
               dias_permanencia, valor_aih, obito, uti, procedimento_principal
           ]]) AS changed
    FROM remade_fields
    UNION ALL
    SELECT [uf, uf], [data_internacao, data_internacao], obito, valor_aih, dias_permanencia, false
    FROM master_events WHERE raw_aih IS NULL
), dated AS (
    SELECT *, [date_trunc('month', try_strptime(
               regexp_replace(regexp_extract(day, '^\d{4}-\d\d-\d\d'), '^0000.*', ''), '%Y-%m-%d'
           )) FOR day IN data_internacao] AS months
    FROM events
)
SELECT uf[2] AS uf, year(months[2])::INT AS ano, month(months[2])::INT AS mes, count(*) AS total_internacoes,
       count(*) FILTER (died) AS total_obitos, sum(amount) AS total_valor, avg(stay) AS tempo_medio_permanencia,
       count(*) FILTER (changed) AS changed_events,
       count(*) FILTER (uf[1] IS DISTINCT FROM uf[2] OR months[1] IS DISTINCT FROM months[2]) AS moved_in
FROM dated
GROUP BY 1, 2, 3
