-- Distinct (code, city) pairs kept, added and removed by a refresh, at four levels.
WITH old_pairs AS (
  SELECT DISTINCT codigo, cod_cidade FROM dim_postal
  WHERE regexp_full_match(codigo, '[0-9]{8}') AND cod_cidade IS NOT NULL
),
new_pairs AS (
  SELECT DISTINCT codigo, cod_cidade FROM published_addresses
  WHERE regexp_full_match(codigo, '[0-9]{8}') AND cod_cidade IS NOT NULL
),
pairs AS (
  SELECT coalesce(o.codigo, n.codigo) AS codigo, coalesce(o.cod_cidade, n.cod_cidade) AS city,
         CAST(o.codigo IS NOT NULL AND n.codigo IS NOT NULL AS INTEGER) AS kept,
         CAST(o.codigo IS NULL AS INTEGER) AS added,
         CAST(n.codigo IS NULL AS INTEGER) AS removed
  FROM old_pairs o FULL JOIN new_pairs n ON o.codigo = n.codigo AND o.cod_cidade = n.cod_cidade
),
levels AS (
  SELECT 'total' AS level, '' AS prefix, NULL::INTEGER AS cod_cidade, * FROM pairs
  UNION ALL SELECT 'region', left(codigo, 1), NULL, * FROM pairs
  UNION ALL SELECT 'sector', left(codigo, 3), NULL, * FROM pairs
  UNION ALL SELECT 'city', left(codigo, 3), city, * FROM pairs
)
SELECT level, prefix, cod_cidade, sum(kept)::BIGINT AS kept, sum(added)::BIGINT AS added,
       sum(removed)::BIGINT AS removed
FROM levels GROUP BY ALL
