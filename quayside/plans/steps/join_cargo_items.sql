SELECT c.*, codes AS item_codes, total_weight AS item_weight
FROM typed_cargo c
LEFT JOIN container_totals i ON c.source_year = i.source_year AND c.idcarga = i.idcarga
