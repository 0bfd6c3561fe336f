-- Per non-null code, the street rows of rank 1 by update time (latest first, nulls last), ties and repeats kept.
SELECT cep, log_nu, dt_atualizacao FROM (
  SELECT cep, log_nu, dt_atualizacao,
         rank() OVER (PARTITION BY cep ORDER BY dt_atualizacao DESC NULLS LAST) AS r
  FROM log_logradouro WHERE cep IS NOT NULL
) WHERE r = 1
