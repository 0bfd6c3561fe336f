-- Lookup keys carried by more than one lookup row: by id alone and by id plus folded state.
SELECT 'localidade' AS lookup, 'id' AS match, loc_nu AS id, CAST(NULL AS VARCHAR) AS state, count(*) AS matches
FROM log_localidade WHERE loc_nu IS NOT NULL GROUP BY loc_nu HAVING count(*) > 1
UNION ALL
SELECT 'localidade', 'id_state', loc_nu, lower(rtrim(ufe_sg)), count(*)
FROM log_localidade WHERE loc_nu IS NOT NULL AND ufe_sg IS NOT NULL
GROUP BY loc_nu, lower(rtrim(ufe_sg)) HAVING count(*) > 1
UNION ALL
SELECT 'bairro', 'id', bai_nu, CAST(NULL AS VARCHAR), count(*)
FROM log_bairro WHERE bai_nu IS NOT NULL GROUP BY bai_nu HAVING count(*) > 1
UNION ALL
SELECT 'bairro', 'id_state', bai_nu, lower(rtrim(ufe_sg)), count(*)
FROM log_bairro WHERE bai_nu IS NOT NULL AND ufe_sg IS NOT NULL
GROUP BY bai_nu, lower(rtrim(ufe_sg)) HAVING count(*) > 1
