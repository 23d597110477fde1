SELECT id, emitido_em, uf, cnes, cid_principal, cid_descricao, idade, data_internacao, dias_permanencia, valor_aih,
       obito, source_table, replay_sequence, replay_cycle, raw_n_aih, raw_cbor, raw_val_tot
FROM topic_events
