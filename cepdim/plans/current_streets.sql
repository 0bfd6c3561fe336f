-- Streets after all changes: the change with the highest number decides, else the exported row.
WITH latest AS (
  SELECT * FROM log_logradouro_delta
  QUALIFY row_number() OVER (PARTITION BY log_nu ORDER BY mud_nu DESC) = 1
)
SELECT * EXCLUDE (mud_nu, ent_nu, log_operacao) FROM latest WHERE log_operacao IS DISTINCT FROM 'DEL'
UNION ALL
SELECT DISTINCT * FROM log_logradouro WHERE log_nu NOT IN (SELECT log_nu FROM latest)
