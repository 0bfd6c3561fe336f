-- Over the byte-exact merge (relation consolidated_addresses_exact): groups of distinct rows
-- equal after folding, with the first row byte-wise and the number of distinct variants.
WITH d AS (SELECT DISTINCT * FROM consolidated_addresses_exact),
ranked AS (
  SELECT *,
    row_number() OVER w AS rn,
    count(*) OVER (PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))) AS variants
  FROM d
  WINDOW w AS (PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
               lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
               ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua)
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, rua, variants FROM ranked
WHERE rn = 1 AND variants > 1
