-- Delivered lines whose field count (one more than their ';' count) is not 8.
SELECT line_no, file_name, line, CAST(length(line) - length(replace(line, ';', '')) + 1 AS INTEGER) AS field_count
FROM export_lines
WHERE length(line) - length(replace(line, ';', '')) + 1 <> 8
