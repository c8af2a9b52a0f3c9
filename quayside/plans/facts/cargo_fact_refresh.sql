WITH old_items AS (
    SELECT source_year, idcarga, list(code ORDER BY seq) AS codes,
           CASE WHEN count(weight) = count(*) THEN sum(weight) END AS total
    FROM typed_items
    WHERE received_at < TIMESTAMP '2020-01-01'
    GROUP BY ALL
), compared AS (
    SELECT f.*, codes, total, greatest(c.received_at, b.received_at) >= TIMESTAMP '2020-01-01' AS is_new
    FROM cargo_fact f
    JOIN carga c ON c.seq = cargo_seq
    JOIN atracacao b ON b.seq = berthing_seq
    LEFT JOIN old_items o ON o.source_year = f.source_year AND o.idcarga = f.idcarga
)
SELECT cargo_seq, berthing_seq, if(is_new, 'insert', 'update') AS change, source_year, idcarga,
       cdmercadoria, CASE WHEN NOT is_new THEN total END AS old_peso_liquido, peso_liquido
FROM compared
WHERE is_new OR (
    carga_geral_acondicionamento = 'Conteinerizada'
    AND (codes IS DISTINCT FROM cdmercadoria OR total IS DISTINCT FROM peso_liquido)
)
