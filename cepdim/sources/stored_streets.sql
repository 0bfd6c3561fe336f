-- The street table exactly as stored.
SELECT log_nu, ufe_sg, loc_nu, bai_nu_ini, bai_nu_fim, tlo_tx, log_no, log_no_abrev,
       log_complemento, cep, log_sta_tlo, dt_atualizacao
FROM log_logradouro
