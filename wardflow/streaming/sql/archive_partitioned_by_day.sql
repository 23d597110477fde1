SELECT year(utc)::INT AS ano, month(utc)::INT AS mes, day(utc)::INT AS dia, count(*) AS records,
       count(*) FILTER (id IS NULL) AS without_id, count(raw_n_aih) AS with_raw, sum(valor_aih) AS total_valor
FROM (SELECT *, make_timestamp(epoch_us(kafka_timestamp)) AS utc FROM topic_events)
GROUP BY 1, 2, 3
