-- Community mailboxes whose code no street has (folded), with every city matching
-- their city id; folded duplicates collapse to the row sorting first byte-wise.
WITH street_codes AS (
  SELECT DISTINCT lower(rtrim(cep)) AS k FROM log_logradouro WHERE cep IS NOT NULL
),
parts AS (
  SELECT m.cep, 'BRA' AS pais, m.ufe_sg AS uf, m.loc_nu AS cod_cidade, c.loc_no AS cidade,
         CAST(NULL AS VARCHAR) AS bairro, m.cpc_endereco AS rua
  FROM log_cpc m
  LEFT JOIN log_localidade c ON c.loc_nu = m.loc_nu
  WHERE m.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(m.cep)))
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
      ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua) AS rn
  FROM parts
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, rua FROM ranked WHERE rn = 1
