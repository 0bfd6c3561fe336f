-- Streets with every city matching id and folded state and every neighbourhood
-- matching first-neighbourhood id and folded state; folded duplicates collapse
-- to the row sorting first byte-wise. rua keeps ';'.
WITH parts AS (
  SELECT s.cep, 'BRA' AS pais, s.ufe_sg AS uf, c.loc_nu AS cod_cidade, c.loc_no AS cidade,
         b.bai_no AS bairro, coalesce(s.tlo_tx, '') || ' ' || coalesce(s.log_no, '') AS rua
  FROM log_logradouro s
  LEFT JOIN log_bairro b
    ON b.bai_nu = s.bai_nu_ini AND lower(rtrim(b.ufe_sg)) = lower(rtrim(s.ufe_sg))
  LEFT JOIN log_localidade c
    ON c.loc_nu = s.loc_nu AND lower(rtrim(c.ufe_sg)) = lower(rtrim(s.ufe_sg))
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(cep)), lower(rtrim(pais)), lower(rtrim(uf)), cod_cidade,
                   lower(rtrim(cidade)), lower(rtrim(bairro)), lower(rtrim(rua))
      ORDER BY cep, pais, uf, cod_cidade, cidade, bairro, rua) AS rn
  FROM parts
)
SELECT cep, pais, uf, cod_cidade, cidade, bairro, rua FROM ranked WHERE rn = 1
