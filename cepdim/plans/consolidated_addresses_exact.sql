-- Merged address list with byte-exact text comparison: exact state match in the
-- street lookups, exact code test, whole-row DISTINCT; then ';' in rua becomes ','.
WITH street_codes AS (
  SELECT DISTINCT cep AS k FROM log_logradouro WHERE cep IS NOT NULL
),
parts AS (
  SELECT DISTINCT s.cep, 'BRA' AS pais, s.ufe_sg AS uf, c.loc_nu AS cod_cidade, c.loc_no AS cidade,
         b.bai_no AS bairro, coalesce(s.tlo_tx, '') || ' ' || coalesce(s.log_no, '') AS rua
  FROM log_logradouro s
  LEFT JOIN log_bairro b ON b.bai_nu = s.bai_nu_ini AND b.ufe_sg = s.ufe_sg
  LEFT JOIN log_localidade c ON c.loc_nu = s.loc_nu AND c.ufe_sg = s.ufe_sg
  UNION
  SELECT l.cep, 'BRA', l.ufe_sg, l.loc_nu, l.loc_no, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM log_localidade l
  WHERE l.cep IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = l.cep)
  UNION
  SELECT m.cep, 'BRA', m.ufe_sg, m.loc_nu, c.loc_no, CAST(NULL AS VARCHAR), m.cpc_endereco
  FROM log_cpc m
  LEFT JOIN log_localidade c ON c.loc_nu = m.loc_nu
  WHERE m.cep IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = m.cep)
  UNION
  SELECT g.cep, 'BRA', g.ufe_sg, g.loc_nu, c.loc_no, b.bai_no, g.gru_endereco
  FROM log_grande_usuario g
  LEFT JOIN log_localidade c ON c.loc_nu = g.loc_nu
  LEFT JOIN log_bairro b ON b.bai_nu = g.bai_nu
  WHERE g.cep IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = g.cep)
  UNION
  SELECT u.cep, 'BRA', u.ufe_sg, u.loc_nu, c.loc_no, b.bai_no, u.uop_endereco
  FROM log_unid_oper u
  LEFT JOIN log_localidade c ON c.loc_nu = u.loc_nu
  LEFT JOIN log_bairro b ON b.bai_nu = u.bai_nu
  WHERE u.cep IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = u.cep)
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, replace(rua, ';', ',') AS rua FROM parts
