SELECT 'Atracacao' AS dataset, * FROM typed_berthings
UNION ALL BY NAME SELECT 'TemposAtracacao' AS dataset, * FROM typed_durations
UNION ALL BY NAME SELECT 'Carga' AS dataset, * FROM typed_cargo
UNION ALL BY NAME
SELECT 'Carga_Conteinerizada' AS dataset,
       * RENAME (code AS cdmercadoriaconteinerizada, weight AS vlpesocargaconteinerizada)
FROM typed_items
