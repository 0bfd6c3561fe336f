-- Built rows (published_dimension) holding ';' (delimiter) or else CR/LF (line_break) in any value.
WITH r AS (
  SELECT *,
    CASE WHEN contains(coalesce(codigo, '') || coalesce(pais, '') || coalesce(uf, '') || coalesce(cidade, '')
                       || coalesce(bairro, '') || coalesce(rua, '') || coalesce(rua_hash, ''), ';') THEN 'delimiter'
         WHEN regexp_matches(coalesce(codigo, '') || coalesce(pais, '') || coalesce(uf, '') || coalesce(cidade, '')
                       || coalesce(bairro, '') || coalesce(rua, '') || coalesce(rua_hash, ''), '[\r\n]') THEN 'line_break'
    END AS reason
  FROM published_dimension
)
SELECT * FROM r WHERE reason IS NOT NULL
