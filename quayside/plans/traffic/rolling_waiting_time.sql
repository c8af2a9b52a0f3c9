SELECT DISTINCT cdporto, berthing_day, count(*) OVER (PARTITION BY cdporto, berthing_day) AS berthings,
       count(*) OVER w AS berthings_30d,
       CAST(sum(tesperaatracacao) OVER w AS DOUBLE) / count(tesperaatracacao) OVER w AS mean_waiting_30d
FROM (
    SELECT *, CAST(moment AS DATE) AS berthing_day
    FROM berthing_fact JOIN moment_values ON text = data_atracacao
    WHERE cdporto IS NOT NULL
)
WINDOW w AS (PARTITION BY cdporto ORDER BY berthing_day RANGE INTERVAL 29 DAY PRECEDING)
