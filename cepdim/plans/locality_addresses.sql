-- Localities with their own code that no street has (folded comparison);
-- folded duplicates collapse to the row sorting first byte-wise.
WITH street_codes AS (
  SELECT DISTINCT lower(rtrim(cep)) AS k FROM log_logradouro WHERE cep IS NOT NULL
),
parts AS (
  SELECT l.cep, 'BRA' AS pais, l.ufe_sg AS uf, l.loc_nu AS cod_cidade, l.loc_no AS cidade,
         CAST(NULL AS VARCHAR) AS bairro, CAST(NULL AS VARCHAR) AS rua
  FROM log_localidade l
  WHERE l.cep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM street_codes sc WHERE sc.k = lower(rtrim(l.cep)))
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
      ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua) AS rn
  FROM parts
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, rua FROM ranked WHERE rn = 1
