-- The dimension reloaded from the newest export month: parsed lines (postal_file_lines)
-- of files in the largest exportacao_YYYY-MM folder, without file name and line number.
SELECT codigo, pais, uf, cod_cidade, cidade, bairro, rua, rua_hash
FROM postal_file_lines
WHERE regexp_extract(file_name, 'exportacao_([0-9]{4}-[0-9]{2})(/|$)', 1) = (
  SELECT max(regexp_extract(file_name, 'exportacao_([0-9]{4}-[0-9]{2})(/|$)', 1)) FROM export_lines
)
