WITH drawn AS (
    SELECT cnes, id, row_number() OVER (PARTITION BY cnes ORDER BY id) AS draw_no,
           count(*) OVER (PARTITION BY cnes) AS population,
           least(greatest(ceil(population / 50), 3), population) AS size
    FROM (SELECT DISTINCT cnes, id FROM master_events WHERE cnes IS NOT NULL AND id IS NOT NULL)
)
SELECT cnes, id, draw_no, population, population / size AS weight FROM drawn WHERE draw_no <= size
