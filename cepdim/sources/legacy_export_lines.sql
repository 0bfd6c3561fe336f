-- Legacy export lines of the built rows (published_dimension): the eight values joined by ';',
-- null as '', no quoting; rows whose line would not have 8 fields or would hold CR/LF are refused.
WITH lines AS (
  SELECT coalesce(codigo, '') || ';' || coalesce(pais, '') || ';' || coalesce(uf, '') || ';'
         || coalesce(CAST(cod_cidade AS VARCHAR), '') || ';' || coalesce(cidade, '') || ';'
         || coalesce(bairro, '') || ';' || coalesce(rua, '') || ';' || coalesce(rua_hash, '') AS line
  FROM published_dimension
)
SELECT line FROM lines
WHERE length(line) - length(replace(line, ';', '')) = 7
  AND NOT contains(line, chr(13)) AND NOT contains(line, chr(10))
