SELECT source_table, field_name, count(*) AS checked,
       count(*) FILTER (pair[1] IS DISTINCT FROM pair[2]) AS differing,
       count(pair[2]) FILTER (pair[1] IS NULL) AS repairable
FROM remade_fields UNPIVOT (pair FOR field_name IN (COLUMNS(* EXCLUDE (source_table))))
GROUP BY ALL
