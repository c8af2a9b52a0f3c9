SELECT c.seq AS cargo_seq, b.seq AS berthing_seq,
       c.* EXCLUDE (seq, source_year, received_at, peso_liquido), mes, ano, peso_liquido, c.source_year
FROM cargo_contents c
JOIN typed_berthings b ON c.source_year = b.source_year AND c.idatracacao = b.idatracacao
WHERE c.source_year BETWEEN 2017 AND 2019
