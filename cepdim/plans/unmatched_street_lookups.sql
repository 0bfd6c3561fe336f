-- Street ids whose city lookup (loc_nu and folded state) or neighbourhood lookup
-- (bai_nu_ini and folded state) finds no row.
WITH checked AS (
  SELECT DISTINCT s.log_nu,
    NOT EXISTS (SELECT 1 FROM log_localidade c
                WHERE c.loc_nu = s.loc_nu AND lower(rtrim(c.ufe_sg)) = lower(rtrim(s.ufe_sg))) AS city_missing,
    NOT EXISTS (SELECT 1 FROM log_bairro b
                WHERE b.bai_nu = s.bai_nu_ini AND lower(rtrim(b.ufe_sg)) = lower(rtrim(s.ufe_sg))) AS bairro_missing
  FROM log_logradouro s
)
SELECT log_nu, city_missing, bairro_missing FROM checked WHERE city_missing OR bairro_missing
