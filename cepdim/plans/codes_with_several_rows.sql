-- Over the merged list (relation consolidated_addresses): non-null codes with more than one row.
SELECT cep, count(*) AS rows FROM consolidated_addresses
WHERE cep IS NOT NULL GROUP BY cep HAVING count(*) > 1
