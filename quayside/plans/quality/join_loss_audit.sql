WITH lefts AS (
    SELECT 'berthing_times' AS link, 'durations' AS other, source_year, idatracacao AS id FROM atracacao
    UNION ALL SELECT 'times_berthing', 'berthings', source_year, idatracacao FROM tempos_atracacao
    UNION ALL SELECT 'cargo_berthing', 'berthings', source_year, idatracacao FROM carga
    UNION ALL SELECT 'item_cargo', 'cargo', source_year, idcarga FROM carga_conteinerizada
    UNION ALL SELECT 'container_items', 'items', source_year, idcarga FROM carga
    WHERE carga_geral_acondicionamento = 'Conteinerizada'
), rights AS (
    SELECT 'durations' AS other, source_year, idatracacao AS id FROM tempos_atracacao
    UNION ALL SELECT 'berthings', source_year, idatracacao FROM atracacao
    UNION ALL SELECT 'cargo', source_year, idcarga FROM carga
    UNION ALL SELECT 'items', source_year, idcarga FROM carga_conteinerizada
)
SELECT link, source_year, count(*) AS left_rows, count(*) - count(id) AS null_key,
       count(id) - count(found) AS unmatched, count(*) FILTER (found = 1) AS matched_once,
       count(*) FILTER (found > 1) AS matched_many, CAST(coalesce(sum(found), 0) AS BIGINT) AS pair_rows
FROM lefts
LEFT JOIN (SELECT *, count(*) AS found FROM rights GROUP BY ALL) USING (other, source_year, id)
GROUP BY ALL
