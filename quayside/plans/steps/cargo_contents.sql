SELECT c.* REPLACE (
           CASE WHEN carga_geral_acondicionamento = 'Conteinerizada' THEN codes
                WHEN c.cdmercadoria IS NOT NULL THEN [c.cdmercadoria] END AS cdmercadoria
       ),
       CASE WHEN carga_geral_acondicionamento = 'Conteinerizada' THEN total_weight
            ELSE vlpesocargabruta END AS peso_liquido
FROM typed_cargo c
LEFT JOIN container_totals i ON c.source_year = i.source_year AND c.idcarga = i.idcarga
