SELECT row_no AS replay_sequence, uf AS msg_key, id, '2025-09-04T00:00:00' AS emitido_em, uf,
       t_diag_princ AS cid_principal, faixa_etaria, d_dt_inter || ' 00:00:00' AS data_internacao,
       dias_permanencia, valor_aih, obito, 'public.aih' AS source_table, 1 AS replay_cycle, n_aih AS raw_n_aih
FROM identified_aih
