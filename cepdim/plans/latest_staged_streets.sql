-- One street row per log_nu, the latest by update time (rows sharing log_nu are copies).
SELECT DISTINCT ON (log_nu) log_nu, ufe_sg, loc_nu, bai_nu_ini, bai_nu_fim, tlo_tx, log_no,
       log_no_abrev, log_complemento, cep, log_sta_tlo, dt_atualizacao
FROM log_logradouro
ORDER BY log_nu, dt_atualizacao DESC
