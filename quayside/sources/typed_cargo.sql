SELECT c.* REPLACE (number AS vlpesocargabruta)
FROM (
    SELECT seq, source_year, received_at, idcarga, idatracacao,
           CASE WHEN NOT list_contains(
               (SELECT list(token) FROM missing_tokens),
               COLUMNS(* EXCLUDE (seq, source_year, received_at, idcarga, idatracacao))
           ) THEN COLUMNS(* EXCLUDE (seq, source_year, received_at, idcarga, idatracacao)) END
    FROM carga
) c
LEFT JOIN number_values ON raw_value = c.vlpesocargabruta
