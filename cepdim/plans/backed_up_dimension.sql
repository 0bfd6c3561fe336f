-- The backup after one backup run: its earlier rows plus every dim_postal row, repeats kept.
SELECT codigo, pais, uf, cod_cidade, cidade, bairro, rua, rua_hash FROM dim_postal_backup
UNION ALL
SELECT codigo, pais, uf, cod_cidade, cidade, bairro, rua, rua_hash FROM dim_postal
