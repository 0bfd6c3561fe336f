-- Distinct (source, id, cep) whose non-null code is not exactly eight ASCII digits.
WITH coded AS (
  SELECT 'logradouro' AS source, log_nu AS id, cep FROM log_logradouro
  UNION ALL SELECT 'localidade', loc_nu, cep FROM log_localidade
  UNION ALL SELECT 'cpc', cpc_nu, cep FROM log_cpc
  UNION ALL SELECT 'grande_usuario', gru_nu, cep FROM log_grande_usuario
  UNION ALL SELECT 'unid_oper', uop_nu, cep FROM log_unid_oper
)
SELECT DISTINCT source, id, cep FROM coded
WHERE cep IS NOT NULL AND NOT regexp_full_match(cep, '[0-9]{8}')
