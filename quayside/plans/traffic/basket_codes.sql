SELECT DISTINCT dense_rank() OVER (ORDER BY source_year, idcarga) AS basket, code
FROM typed_items
WHERE idcarga IS NOT NULL AND code IS NOT NULL
