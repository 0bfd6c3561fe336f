-- Fallback records (locality, mailbox, large user, unit) whose non-null code some
-- street also has, compared folded; streets counts matching street rows, repeats included.
WITH street_counts AS (
  SELECT lower(rtrim(cep)) AS k, count(*) AS streets
  FROM log_logradouro WHERE cep IS NOT NULL GROUP BY 1
),
fallback AS (
  SELECT 'localidade' AS source, CAST(loc_nu AS BIGINT) AS id, cep FROM log_localidade WHERE cep IS NOT NULL
  UNION
  SELECT 'cpc', cpc_nu, cep FROM log_cpc WHERE cep IS NOT NULL
  UNION
  SELECT 'grande_usuario', gru_nu, cep FROM log_grande_usuario WHERE cep IS NOT NULL
  UNION
  SELECT 'unid_oper', uop_nu, cep FROM log_unid_oper WHERE cep IS NOT NULL
)
SELECT f.source, f.id, f.cep, s.streets
FROM fallback f JOIN street_counts s ON s.k = lower(rtrim(f.cep))
