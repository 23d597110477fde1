WITH reached AS (
    SELECT max(emitted) FILTER (in_first_half) AS midway, max(emitted) AS finally FROM topic_events GROUP BY kafka_partition
), stages AS (
    SELECT unnest([1, 2, 3, 4]) AS stage,
           unnest([NULL, min(midway), min(midway), greatest(min(midway), min(finally))]) AS cutoff
    FROM reached
), sides AS (
    SELECT *, CASE WHEN emitted > coalesce(cutoff, '-infinity') THEN if(in_first_half OR stage >= 3, 'speed', NULL)
                   WHEN stage = 4 OR (stage >= 2 AND in_first_half) THEN 'batch' END AS fonte
    FROM topic_events, stages
)
SELECT stage, uf, ano, mes, fonte, count(*) AS total_internacoes, count(*) FILTER (obito) AS total_obitos,
       sum(valor_aih) AS total_valor, avg(dias_permanencia) AS tempo_medio_permanencia,
       timezone('UTC', any_value(cutoff)) AS cutoff
FROM sides
WHERE uf IS NOT NULL AND ano IS NOT NULL AND fonte IS NOT NULL
GROUP BY stage, uf, ano, mes, fonte
