-- Lines of past exports against street_history: each line looks for states valid at its export time.
WITH marked AS (
  SELECT line_no, file_name,
         CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
                   AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM export_lines
),
asked AS (
  SELECT line_no, split_part(line, ';', 1) AS code, lower(rtrim(split_part(line, ';', 7))) AS street,
         CAST(regexp_extract(file_name, '^exportacao_([0-9]{4}-[0-9]{2})/', 1) || '-01' AS DATE)
           + INTERVAL 1 MONTH AS export_time
  FROM marked
  WHERE length(line) - length(replace(line, ';', '')) = 7
    AND split_part(line, ';', 1) <> '' AND split_part(line, ';', 7) <> ''
    AND regexp_matches(file_name, '^exportacao_[0-9]{4}-(0[1-9]|1[0-2])/')
),
states AS (
  SELECT cep, valid_from, valid_to,
         lower(rtrim(replace(replace(coalesce(tlo_tx, '') || ' ' || coalesce(log_no, ''), ';', ','),
                             '"', ''))) AS street
  FROM street_history
)
SELECT a.line_no,
       coalesce(bool_or(s.valid_from < a.export_time
                        AND (s.valid_to IS NULL OR s.valid_to >= a.export_time)), FALSE) AS known_then,
       coalesce(bool_or(s.valid_from < a.export_time AND s.street = a.street
                        AND (s.valid_to IS NULL OR s.valid_to >= a.export_time)), FALSE) AS right_then,
       coalesce(bool_or(s.valid_to IS NULL AND s.street = a.street), FALSE) AS right_now
FROM asked a LEFT JOIN states s ON s.cep = a.code
GROUP BY a.line_no
