SELECT 'tempos_atracacao' AS table_name, seq, 'tesperaatracacao' AS column_name, source_year,
       tesperaatracacao AS raw_value
FROM tempos_atracacao
UNION ALL
SELECT 'tempos_atracacao', seq, 'tatracado', source_year, tatracado FROM tempos_atracacao
UNION ALL
SELECT 'carga', seq, 'vlpesocargabruta', source_year, vlpesocargabruta FROM carga
UNION ALL
SELECT 'carga_conteinerizada', seq, 'vlpesocargaconteinerizada', source_year,
       vlpesocargaconteinerizada
FROM carga_conteinerizada
