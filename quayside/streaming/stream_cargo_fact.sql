SELECT cargo_seq, berthing_seq, source_year, idcarga, ano, mes, cdmercadoria, peso_liquido
FROM cargo_fact
