-- Codes that changes took from streets and no street has now, with the code that replaced them.
WITH RECURSIVE steps AS (
  SELECT DISTINCT log_nu, -1 AS mud_nu, cep FROM log_logradouro
  UNION ALL
  SELECT DISTINCT log_nu, mud_nu, CASE WHEN log_operacao = 'DEL' THEN NULL ELSE cep END
  FROM log_logradouro_delta
),
moves AS (
  SELECT mud_nu, cep AS next_code, lag(cep) OVER w AS old_code, lead(log_nu) OVER w IS NULL AS last
  FROM steps WINDOW w AS (PARTITION BY log_nu ORDER BY mud_nu)
),
in_use AS (SELECT DISTINCT next_code AS code FROM moves WHERE last AND next_code IS NOT NULL),
successors AS (
  SELECT old_code, next_code FROM moves
  WHERE old_code IS NOT NULL AND old_code IS DISTINCT FROM next_code
    AND old_code NOT IN (SELECT code FROM in_use)
  QUALIFY row_number() OVER (PARTITION BY old_code ORDER BY mud_nu DESC) = 1
),
followed AS (
  SELECT old_code, next_code AS final_code, CAST(next_code IS NOT NULL AS BIGINT) AS moves
  FROM successors
  UNION ALL
  SELECT f.old_code, s.next_code, f.moves + CAST(s.next_code IS NOT NULL AS BIGINT)
  FROM followed f JOIN successors s ON s.old_code = f.final_code
)
SELECT old_code, final_code, moves FROM followed
WHERE final_code IS NULL OR final_code NOT IN (SELECT old_code FROM successors)
