-- Cleaned admissions with their record id and their place in the default order of a load.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_key FROM clean_aih
), members AS (
    SELECT row_key, name, value
    FROM (SELECT row_key,
                 coalesce(to_json(COLUMNS(
                     '^(.*_cmpt|dt_.*|cep|munic_.*|cgc_hosp|cnes|nasc|sexo|idade|cod_idade|nacional|instru|raca_cor'
                     '|etnia|cbor|morte|uti_mes_to|marca_uti|proc_.*|n_aih|infehosp|ind_vdrl|diag.*|cid_morte)$'
                 ))::VARCHAR, 'null'),
                 coalesce(regexp_replace(COLUMNS('^val_')::VARCHAR, '0$', ''), 'null')
          FROM numbered)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_key))))
), ids AS (
    SELECT row_key,
           sha1('{' || string_agg(
               '"' || name || '": ' || array_to_string(list_transform(
                   regexp_extract_all(value, '\\u....|\\.|[^\\]+'),
                   lambda piece: if(starts_with(piece, '\u'), lower(piece), piece)), ''),
               ', ' ORDER BY name) || '}') AS id
    FROM members
    GROUP BY row_key
)
SELECT *, row_number() OVER (ORDER BY ano_cmpt, mes_cmpt, dt_inter, dt_saida, n_aih, id) AS row_no
FROM numbered JOIN ids USING (row_key)
