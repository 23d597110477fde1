SELECT kafka_partition, kafka_offset, if(in_first_half, 1, 2) AS run_no, id, uf, valor_aih FROM topic_events
