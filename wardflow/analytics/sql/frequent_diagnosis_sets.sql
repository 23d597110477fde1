WITH baskets AS (
    SELECT list_sort(list_distinct(list_append(secondary_codes, nullif(t_diag_princ, '0000')))) AS basket
    FROM clean_aih
), subsets AS (
    SELECT list_filter(basket, lambda code, place: (choice >> (place - 1)) & 1 = 1) AS members
    FROM (SELECT basket, unnest(range(1 << len(basket))) AS choice FROM baskets)
    WHERE bit_count(choice) > 1
)
SELECT array_to_string(members, ',') AS codes, len(members)::INT AS set_size, count(*) AS admissions,
       count(*) / (SELECT count(*) FROM aih) AS support
FROM subsets
GROUP BY members
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(*) FROM aih)
