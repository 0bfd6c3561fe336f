-- Runs of neighbouring distinct codes with one and the same city, by one global ordering.
WITH codes AS (
  SELECT codigo, CASE WHEN min(cod_cidade) = max(cod_cidade) THEN min(cod_cidade) END AS city
  FROM dim_postal
  WHERE regexp_full_match(codigo, '[0-9]{8}') AND cod_cidade IS NOT NULL
  GROUP BY codigo
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY codigo)
            - row_number() OVER (PARTITION BY city ORDER BY codigo) AS run
  FROM codes
)
SELECT city AS cod_cidade, min(codigo) AS first_code, max(codigo) AS last_code,
       count(*) AS code_count
FROM numbered WHERE city IS NOT NULL
GROUP BY city, run
