-- Raw admissions with their trimmed text (t_*), their dates (d_*) and the fields of their events.
WITH trimmed AS (
    SELECT *,
           nullif(regexp_replace(
               COLUMNS('^(dt_.*|cep|munic_.*|cnes|nasc|proc_.*|n_aih|diag.*)$'),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS 't_\0'
    FROM aih
), parsed AS (
    SELECT *,
           try_strptime(regexp_replace(regexp_extract(COLUMNS('^t_(dt_.*|nasc)$'), '^[0-9]{8}$'), '^0000.*', ''),
                        '%Y%m%d')::DATE AS 'd_\1',
           CASE WHEN sexo = 1 THEN 'M' WHEN sexo IN (2, 3) THEN 'F' END AS sex,
           CASE WHEN idade IS NULL THEN NULL
                WHEN cod_idade IN (2, 3) THEN 0
                WHEN cod_idade = 5 THEN greatest(idade, 100)
                ELSE idade END AS age
    FROM trimmed
)
SELECT parsed.*,
       home.uf AS home_uf,
       treated.uf AS treated_uf,
       coalesce(home.uf, treated.uf) AS uf,
       CASE WHEN age < 5 THEN '0-4'
            WHEN age < 20 THEN (age // 5 * 5) || '-' || (age // 5 * 5 + 4)
            WHEN age < 80 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9)
            WHEN age >= 80 THEN '80+' END AS faixa_etaria,
       greatest(d_dt_saida - d_dt_inter, 0)::INT AS dias_permanencia,
       coalesce(val_tot, 0)::DOUBLE AS valor_aih,
       coalesce(morte = 1, false) AS obito,
       coalesce(uti_mes_to > 0 OR marca_uti > 0 OR val_uti > 0, false) AS uti,
       coalesce(t_proc_rea, t_proc_solic) AS procedimento_principal,
       list_filter(list_distinct([t_diag_secun, t_diagsec1, t_diagsec2, t_diagsec3, t_diagsec4, t_diagsec5,
                                  t_diagsec6, t_diagsec7, t_diagsec8, t_diagsec9]),
                   lambda code: code <> '0000') AS secondary_codes
FROM parsed
LEFT JOIN uf_prefixes home ON home.prefixo = left(t_munic_res, 2)
LEFT JOIN uf_prefixes treated ON treated.prefixo = left(t_munic_mov, 2)
