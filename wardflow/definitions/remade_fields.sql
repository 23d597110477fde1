-- Each archived event that has its raw row, with every derived field as a pair: as stored, and under today's rules.
WITH nested AS (
    SELECT master_events AS stored, raw_aih.* FROM master_events WHERE raw_aih IS NOT NULL
), trimmed AS (
    SELECT *,
           nullif(regexp_replace(COLUMNS('^(dt_.*|munic_.*|cnes|proc_.*|diag_princ)$'),
                                 '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS 't_\0'
    FROM nested
), parsed AS (
    SELECT *,
           try_strptime(regexp_replace(regexp_extract(COLUMNS('^t_(dt_.*)$'), '^[0-9]{8}$'), '^0000.*', ''),
                        '%Y%m%d')::DATE AS 'd_\1',
           CASE WHEN idade IS NULL THEN NULL WHEN cod_idade IN (2, 3) THEN 0
                WHEN cod_idade = 5 THEN greatest(idade, 100) ELSE idade END AS age
    FROM trimmed
)
SELECT stored.source_table,
       [stored.uf, coalesce(home.uf, treated.uf)] AS uf,
       [stored.municipio_codigo, coalesce(t_munic_res, t_munic_mov)] AS municipio_codigo,
       [stored.cnes, t_cnes] AS cnes,
       [stored.cid_principal, t_diag_princ] AS cid_principal,
       [stored.sexo, CASE WHEN sexo = 1 THEN 'M' WHEN sexo IN (2, 3) THEN 'F' END] AS sexo,
       [stored.faixa_etaria, CASE WHEN age < 5 THEN '0-4'
                                  WHEN age < 20 THEN (age // 5 * 5) || '-' || (age // 5 * 5 + 4)
                                  WHEN age < 80 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9)
                                  WHEN age >= 80 THEN '80+' END] AS faixa_etaria,
       [stored.idade, age]::VARCHAR[] AS idade,
       [stored.data_internacao, d_dt_inter || ' 00:00:00'] AS data_internacao,
       [stored.data_alta, d_dt_saida || ' 00:00:00'] AS data_alta,
       [stored.dias_permanencia, greatest(d_dt_saida - d_dt_inter, 0)]::VARCHAR[] AS dias_permanencia,
       [stored.valor_aih + 0.0, coalesce(val_tot, 0) + 0.0]::VARCHAR[] AS valor_aih,
       [stored.obito, coalesce(morte = 1, false)]::VARCHAR[] AS obito,
       [stored.uti, coalesce(uti_mes_to > 0 OR marca_uti > 0 OR val_uti > 0, false)]::VARCHAR[] AS uti,
       [stored.procedimento_principal, coalesce(t_proc_rea, t_proc_solic)] AS procedimento_principal
FROM parsed
LEFT JOIN uf_prefixes home ON home.prefixo = left(t_munic_res, 2)
LEFT JOIN uf_prefixes treated ON treated.prefixo = left(t_munic_mov, 2)
