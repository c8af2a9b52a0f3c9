SELECT seq, source_year, received_at, idatracacao, ano,
       CASE WHEN NOT list_contains(
           (SELECT list(token) FROM missing_tokens),
           COLUMNS(* EXCLUDE (seq, source_year, received_at, idatracacao, ano))
       ) THEN COLUMNS(* EXCLUDE (seq, source_year, received_at, idatracacao, ano)) END
FROM atracacao
