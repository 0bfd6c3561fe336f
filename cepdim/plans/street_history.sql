-- Every state of every street in the order of its changes, with the time it was valid.
WITH steps AS (
  SELECT DISTINCT log_nu, -1 AS mud_nu, '' AS op, ufe_sg, loc_nu, bai_nu_ini, tlo_tx, log_no, cep,
         dt_atualizacao
  FROM log_logradouro
  UNION ALL
  SELECT DISTINCT log_nu, mud_nu, coalesce(log_operacao, ''), ufe_sg, loc_nu, bai_nu_ini, tlo_tx,
         log_no, cep, dt_atualizacao
  FROM log_logradouro_delta
),
timed AS (
  SELECT *, lead(dt_atualizacao) OVER (PARTITION BY log_nu ORDER BY mud_nu) AS valid_to FROM steps
)
SELECT log_nu, row_number() OVER (PARTITION BY log_nu ORDER BY mud_nu) AS version, ufe_sg, loc_nu,
       bai_nu_ini, tlo_tx, log_no, cep, dt_atualizacao AS valid_from, valid_to
FROM timed WHERE op <> 'DEL'
