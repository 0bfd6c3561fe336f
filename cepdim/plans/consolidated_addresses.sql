-- Merged address list, text compared folded (lower case, trailing spaces ignored).
-- Streets with every matching city and neighbourhood (id and folded state),
-- plus localities, mailboxes, large users and units whose code no street has;
-- folded duplicates collapse to the row sorting first byte-wise; then ';' in rua becomes ','.
WITH street_codes AS (
  SELECT DISTINCT lower(rtrim(cep)) AS k FROM log_logradouro WHERE cep IS NOT NULL
),
parts AS (
  SELECT s.cep, 'BRA' AS pais, s.ufe_sg AS uf, c.loc_nu AS cod_cidade, c.loc_no AS cidade,
         b.bai_no AS bairro, coalesce(s.tlo_tx, '') || ' ' || coalesce(s.log_no, '') AS rua
  FROM log_logradouro s
  LEFT JOIN log_bairro b
    ON b.bai_nu = s.bai_nu_ini AND lower(rtrim(b.ufe_sg)) = lower(rtrim(s.ufe_sg))
  LEFT JOIN log_localidade c
    ON c.loc_nu = s.loc_nu AND lower(rtrim(c.ufe_sg)) = lower(rtrim(s.ufe_sg))
  UNION ALL
  SELECT l.cep, 'BRA', l.ufe_sg, l.loc_nu, l.loc_no, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM log_localidade l
  WHERE l.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(l.cep)))
  UNION ALL
  SELECT m.cep, 'BRA', m.ufe_sg, m.loc_nu, c.loc_no, CAST(NULL AS VARCHAR), m.cpc_endereco
  FROM log_cpc m
  LEFT JOIN log_localidade c ON c.loc_nu = m.loc_nu
  WHERE m.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(m.cep)))
  UNION ALL
  SELECT g.cep, 'BRA', g.ufe_sg, g.loc_nu, c.loc_no, b.bai_no, g.gru_endereco
  FROM log_grande_usuario g
  LEFT JOIN log_localidade c ON c.loc_nu = g.loc_nu
  LEFT JOIN log_bairro b ON b.bai_nu = g.bai_nu
  WHERE g.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(g.cep)))
  UNION ALL
  SELECT u.cep, 'BRA', u.ufe_sg, u.loc_nu, c.loc_no, b.bai_no, u.uop_endereco
  FROM log_unid_oper u
  LEFT JOIN log_localidade c ON c.loc_nu = u.loc_nu
  LEFT JOIN log_bairro b ON b.bai_nu = u.bai_nu
  WHERE u.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(u.cep)))
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
      ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua) AS rn
  FROM parts
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, replace(rua, ';', ',') AS rua
FROM ranked WHERE rn = 1
