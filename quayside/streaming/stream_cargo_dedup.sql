SELECT DISTINCT * EXCLUDE (seq, received_at) FROM carga
