-- Decoded messages, and whether each lies in the first half of its partition's offsets.
SELECT *,
       coalesce(uf IS NOT NULL AND cid_principal IS NOT NULL AND valor_aih >= 0, false) AS is_valid,
       kafka_offset - min(kafka_offset) OVER log <= max(kafka_offset) OVER log - kafka_offset AS in_first_half
FROM decoded_records
WHERE kafka_offset IS NOT NULL
WINDOW log AS (PARTITION BY kafka_partition)
