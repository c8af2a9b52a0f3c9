WITH lines AS (
    SELECT 'atracacao' AS table_name, source_year, to_json(t) AS line FROM atracacao t
    UNION ALL SELECT 'tempos_atracacao', source_year, to_json(t) FROM tempos_atracacao t
    UNION ALL SELECT 'carga', source_year, to_json(t) FROM carga t
    UNION ALL SELECT 'carga_conteinerizada', source_year, to_json(t) FROM carga_conteinerizada t
), cells AS (
    SELECT table_name, source_year, column_name, json_extract_string(line, column_name) AS cell,
           json_type(line, column_name) = 'VARCHAR' AS is_text
    FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM lines)
    WHERE column_name NOT IN ('seq', 'source_year', 'received_at')
)
SELECT table_name, source_year, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, count(token) AS token_count,
       count(DISTINCT cell) FILTER (token IS NULL) AS distinct_count,
       CAST(max(length(cell)) FILTER (is_text AND token IS NULL) AS INTEGER) AS max_length
FROM cells LEFT JOIN missing_tokens ON token = cell
GROUP BY ALL
