WITH lines AS (
    SELECT * FROM typed_durations
    WHERE idatracacao IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY source_year, idatracacao, received_at)
), changes AS (
    SELECT * FROM lines
    WINDOW w AS (PARTITION BY source_year, idatracacao ORDER BY received_at)
    QUALIFY row_number() OVER w = 1
        OR tesperaatracacao IS DISTINCT FROM lag(tesperaatracacao) OVER w
        OR tatracado IS DISTINCT FROM lag(tatracado) OVER w
)
SELECT source_year, idatracacao, CAST(row_number() OVER w AS INTEGER) AS version_no,
       tesperaatracacao, tatracado, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY source_year, idatracacao ORDER BY received_at)
