-- Distinct published (rua, rua_hash) with non-null rua, the recomputed token and whether they match.
WITH pairs AS (SELECT DISTINCT rua, rua_hash FROM dim_postal WHERE rua IS NOT NULL)
SELECT p.rua, p.rua_hash, t.token AS expected, coalesce(p.rua_hash = t.token, false) AS matches
FROM pairs p LEFT JOIN salted_tokens t ON t.v = p.rua
