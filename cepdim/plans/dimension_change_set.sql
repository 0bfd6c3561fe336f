-- Distinct rows whose copy count differs between dim_postal (old) and published_dimension (new).
WITH tagged AS (
  SELECT *, 1 AS o, 0 AS n FROM dim_postal
  UNION ALL
  SELECT *, 0, 1 FROM published_dimension
)
SELECT codigo, pais, uf, cod_cidade, cidade, bairro, rua, rua_hash,
       CAST(sum(o) AS BIGINT) AS old_count, CAST(sum(n) AS BIGINT) AS new_count
FROM tagged
GROUP BY ALL
HAVING sum(o) <> sum(n)
