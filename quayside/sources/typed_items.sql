SELECT seq, source_year, received_at, idcarga,
       CASE WHEN cdmercadoriaconteinerizada NOT IN (FROM missing_tokens)
            THEN cdmercadoriaconteinerizada END AS code,
       number AS weight
FROM carga_conteinerizada
LEFT JOIN number_values ON raw_value = vlpesocargaconteinerizada
