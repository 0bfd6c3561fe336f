-- Every vanished street against every new one of its city (published_addresses is the new build).
WITH old_rows AS (
  SELECT cod_cidade, lower(rtrim(rua)) AS k, rua, codigo FROM dim_postal
  WHERE cod_cidade IS NOT NULL AND rua IS NOT NULL
),
new_rows AS (
  SELECT cod_cidade, lower(rtrim(rua)) AS k, rua, codigo FROM published_addresses
  WHERE cod_cidade IS NOT NULL AND rua IS NOT NULL
),
gone AS (
  SELECT cod_cidade, k, min(rua) AS rua, list(DISTINCT codigo) FILTER (codigo IS NOT NULL) AS codes,
         list_distinct(list_transform(range(1, greatest(length(k) - 1, 2)), lambda i: substr(k, i, 3))) AS grams
  FROM old_rows o WHERE NOT EXISTS (
    SELECT 1 FROM new_rows n WHERE n.cod_cidade = o.cod_cidade AND n.k = o.k)
  GROUP BY ALL
),
fresh AS (
  SELECT cod_cidade, k, min(rua) AS rua, list(DISTINCT codigo) FILTER (codigo IS NOT NULL) AS codes,
         list_distinct(list_transform(range(1, greatest(length(k) - 1, 2)), lambda i: substr(k, i, 3))) AS grams
  FROM new_rows n WHERE NOT EXISTS (
    SELECT 1 FROM old_rows o WHERE n.cod_cidade = o.cod_cidade AND n.k = o.k)
  GROUP BY ALL
),
pairs AS (
  SELECT g.cod_cidade, g.rua AS old_rua, f.rua AS new_rua,
         coalesce(list_has_any(g.codes, f.codes), FALSE) AS same_code,
         len(list_intersect(g.grams, f.grams)) AS shared,
         len(g.grams) + len(f.grams) AS total
  FROM gone g JOIN fresh f ON g.cod_cidade = f.cod_cidade
)
SELECT cod_cidade, old_rua, new_rua, same_code, shared / (total - shared) AS similarity
FROM pairs WHERE same_code OR shared / (total - shared) >= 0.7
