-- Large mail recipients whose code no street has (folded), with every city matching their
-- city id and every neighbourhood matching their neighbourhood id (states not
-- compared); folded duplicates collapse to the row sorting first byte-wise.
WITH street_codes AS (
  SELECT DISTINCT lower(rtrim(cep)) AS k FROM log_logradouro WHERE cep IS NOT NULL
),
parts AS (
  SELECT g.cep, 'BRA' AS pais, g.ufe_sg AS uf, g.loc_nu AS cod_cidade, c.loc_no AS cidade,
         b.bai_no AS bairro, g.gru_endereco AS rua
  FROM log_grande_usuario g
  LEFT JOIN log_localidade c ON c.loc_nu = g.loc_nu
  LEFT JOIN log_bairro b ON b.bai_nu = g.bai_nu
  WHERE g.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(g.cep)))
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
      ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua) AS rn
  FROM parts
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, rua FROM ranked WHERE rn = 1
