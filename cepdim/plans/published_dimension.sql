-- Over the merged list (consolidated_addresses) and street tokens (salted_tokens):
-- token of rua where not null or '', then quotes removed from all text and '' made null.
SELECT nullif(replace(c.cep, '"', ''), '') AS codigo,
       nullif(replace(c.pais, '"', ''), '') AS pais,
       nullif(replace(c.uf, '"', ''), '') AS uf,
       c.cod_cidade,
       nullif(replace(c.cidade, '"', ''), '') AS cidade,
       nullif(replace(c.bairro, '"', ''), '') AS bairro,
       nullif(replace(c.rua, '"', ''), '') AS rua,
       t.token AS rua_hash
FROM consolidated_addresses c
LEFT JOIN salted_tokens t ON t.v = c.rua AND c.rua <> ''
