SELECT source_year,
       row_number() OVER (PARTITION BY source_year ORDER BY cargo_seq, berthing_seq) - 1 AS row_index,
       cargo_seq, berthing_seq, idcarga, cdmercadoria, peso_liquido
FROM cargo_fact
