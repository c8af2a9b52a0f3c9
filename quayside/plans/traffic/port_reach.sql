WITH RECURSIVE routes AS (
    SELECT DISTINCT origem, destino FROM typed_cargo WHERE origem <> destino
), reached (place, legs, start_port) USING KEY (place) AS (
    SELECT DISTINCT cdporto, 0, cdporto FROM typed_berthings WHERE sguf ILIKE 'CE' AND cdporto IS NOT NULL
    UNION ALL
    SELECT destino, min(legs) + 1, min(start_port)
    FROM reached JOIN routes ON origem = place
    WHERE destino NOT IN (SELECT place FROM recurring.reached)
    GROUP BY destino
)
SELECT * FROM reached
