-- Published tokens and the newly built tokens of the same street text; null where there is none.
WITH old_tokens AS (
  SELECT DISTINCT rua, rua_hash AS old_hash FROM dim_postal
  WHERE rua IS NOT NULL AND rua_hash IS NOT NULL
),
pairs AS (
  SELECT DISTINCT o.old_hash, n.rua_hash AS new_hash
  FROM old_tokens o LEFT JOIN published_dimension n ON n.rua = o.rua
)
SELECT old_hash, new_hash FROM pairs p
WHERE new_hash IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM pairs q WHERE q.old_hash = p.old_hash AND q.new_hash IS NOT NULL)
