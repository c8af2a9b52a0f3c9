WITH lines AS (
    SELECT 'atracacao' AS table_name, source_year, idatracacao AS record_id,
           CAST(to_json(t) AS VARCHAR) AS contents
    FROM (SELECT * EXCLUDE (seq, received_at) FROM atracacao) t
    UNION ALL
    SELECT 'tempos_atracacao', source_year, idatracacao, CAST(to_json(t) AS VARCHAR)
    FROM (SELECT * EXCLUDE (seq, received_at) FROM tempos_atracacao) t
    UNION ALL
    SELECT 'carga', source_year, idcarga, CAST(to_json(t) AS VARCHAR)
    FROM (SELECT * EXCLUDE (seq, received_at) FROM carga) t
), ids AS (
    SELECT table_name, source_year, record_id, count(*) AS line_count,
           count(DISTINCT contents) AS variants,
           CAST(count(*) OVER (PARTITION BY table_name, record_id) - 1 AS INTEGER) AS other_years
    FROM lines
    WHERE record_id IS NOT NULL
    GROUP BY table_name, source_year, record_id
)
SELECT *, CASE WHEN variants > 1 THEN 'conflict' WHEN line_count > 1 THEN 'copy' ELSE 'reused' END AS kind
FROM ids
WHERE line_count > 1 OR other_years > 0
