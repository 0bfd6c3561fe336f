-- The postal-unit table in staging types: BIGINT ids as plain decimal text, the rest unchanged.
SELECT CAST(uop_nu AS VARCHAR) AS uop_nu, ufe_sg, loc_nu, bai_nu, CAST(log_nu AS VARCHAR) AS log_nu,
       uop_no, uop_endereco, cep, uop_in_cp
FROM log_unid_oper
