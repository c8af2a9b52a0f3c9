SELECT 'fato_atracacao' AS fact, source_year, idatracacao AS id, tatracado AS measure, NULL AS entries
FROM berthing_fact
UNION ALL
SELECT 'fato_carga', source_year, idcarga, peso_liquido, coalesce(len(cdmercadoria), 0)
FROM cargo_fact
