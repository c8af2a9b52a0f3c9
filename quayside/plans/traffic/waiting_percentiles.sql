SELECT cdporto, ano, n AS berthings, waits[(50 * n + 99) // 100] AS p50,
       waits[(90 * n + 99) // 100] AS p90, waits[(99 * n + 99) // 100] AS p99, waits[n] AS longest
FROM (
    SELECT cdporto, ano, count(*) AS n, list(tesperaatracacao ORDER BY tesperaatracacao) AS waits
    FROM berthing_fact
    WHERE tesperaatracacao >= 0
    GROUP BY ALL
)
