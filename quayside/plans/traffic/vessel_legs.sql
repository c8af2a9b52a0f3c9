SELECT from_port, to_port, count(*) AS legs, count(DISTINCT embarcacao) AS vessels,
       count(*) FILTER (travel >= 0) AS timed_legs, avg(travel) FILTER (travel >= 0) / 3600 AS mean_hours
FROM (
    SELECT embarcacao, cdporto AS from_port, lead(cdporto) OVER w AS to_port,
           date_diff('second', left_at, lead(arrived_at) OVER w) AS travel
    FROM latest_berthings
    WHERE embarcacao IS NOT NULL AND cdporto IS NOT NULL AND berthed_at IS NOT NULL
    WINDOW w AS (PARTITION BY embarcacao ORDER BY berthed_at, seq)
)
WHERE to_port IS NOT NULL
GROUP BY ALL
