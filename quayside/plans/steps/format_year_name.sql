SELECT source_year || dataset || '.txt' AS file_name, count(*) AS line_count
FROM (
    SELECT source_year, 'Atracacao' AS dataset FROM atracacao
    UNION ALL SELECT source_year, 'TemposAtracacao' FROM tempos_atracacao
    UNION ALL SELECT source_year, 'Carga' FROM carga
    UNION ALL SELECT source_year, 'Carga_Conteinerizada' FROM carga_conteinerizada
)
GROUP BY ALL
