-- Delivered files parsed: a file loads only if every line has 8 ';'-fields and an empty or
-- integer (INT range) fourth field; a byte-order mark opening its first line is dropped; '' is null.
WITH checked AS (
  SELECT *, length(line) - length(replace(line, ';', '')) + 1 AS fields,
         split_part(line, ';', 4) AS city
  FROM export_lines
),
files AS (
  SELECT file_name, min(line_no) AS first_line,
         sum(CASE WHEN fields <> 8 OR NOT (city = '' OR (regexp_full_match(city, '[+-]?[0-9]+')
                   AND TRY_CAST(city AS INTEGER) IS NOT NULL)) THEN 1 ELSE 0 END) AS bad
  FROM checked GROUP BY file_name
),
good AS (
  SELECT c.file_name, c.line_no,
         CASE WHEN c.line_no = f.first_line AND starts_with(c.line, chr(65279)) THEN substr(c.line, 2)
              ELSE c.line END AS line
  FROM checked c JOIN files f USING (file_name) WHERE f.bad = 0
)
SELECT file_name, line_no,
  nullif(split_part(line, ';', 1), '') AS codigo,
  nullif(split_part(line, ';', 2), '') AS pais,
  nullif(split_part(line, ';', 3), '') AS uf,
  CAST(nullif(split_part(line, ';', 4), '') AS INTEGER) AS cod_cidade,
  nullif(split_part(line, ';', 5), '') AS cidade,
  nullif(split_part(line, ';', 6), '') AS bairro,
  nullif(split_part(line, ';', 7), '') AS rua,
  nullif(split_part(line, ';', 8), '') AS rua_hash
FROM good
