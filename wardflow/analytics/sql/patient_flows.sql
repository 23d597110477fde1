SELECT *, admissions / sum(admissions) OVER (PARTITION BY munic_res) AS origin_share,
       left(munic_res, 2) <> left(munic_mov, 2) AS crosses_state
FROM known_flows
