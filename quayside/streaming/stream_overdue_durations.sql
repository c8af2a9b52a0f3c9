SELECT seq AS berthing_seq, source_year, idatracacao, cdporto, received_at + INTERVAL 168 HOUR AS due_at
FROM typed_berthings b
WHERE idatracacao IS NOT NULL AND NOT EXISTS (
    FROM tempos_atracacao t
    WHERE t.source_year = b.source_year AND t.idatracacao = b.idatracacao
      AND t.received_at <= b.received_at + INTERVAL 168 HOUR
)
