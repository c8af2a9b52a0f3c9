SELECT cdporto, berthing_day, count(*) FILTER (NOT is_late) AS berthings,
       count(DISTINCT embarcacao) FILTER (NOT is_late) AS vessels, count(*) FILTER (is_late) AS late_lines
FROM (
    SELECT *, CAST(berthed_at AS DATE) AS berthing_day,
           received_at >= berthing_day + INTERVAL 31 DAY AS is_late
    FROM dated_berthings
    WHERE cdporto IS NOT NULL AND berthed_at IS NOT NULL
)
GROUP BY ALL
