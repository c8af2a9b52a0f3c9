SELECT c.seq AS cargo_seq, c.* EXCLUDE (seq, received_at), b.seq AS berthing_seq, mes, ano
FROM typed_cargo c
JOIN typed_berthings b ON c.source_year = b.source_year AND c.idatracacao = b.idatracacao
