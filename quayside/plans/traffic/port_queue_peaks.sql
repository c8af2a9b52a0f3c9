WITH changes AS (
    SELECT cdporto, unnest([arrived_at, berthed_at]) AS moment, unnest([1, -1]) AS step
    FROM latest_berthings
    WHERE cdporto IS NOT NULL AND arrived_at < berthed_at
), levels AS (
    SELECT cdporto, moment, count(*) FILTER (step = 1) AS begun, sum(sum(step)) OVER w AS queue,
           date_diff('second', moment, lead(moment) OVER w) AS lasts
    FROM changes
    GROUP BY cdporto, moment
    WINDOW w AS (PARTITION BY cdporto ORDER BY moment)
)
SELECT cdporto, CAST(sum(begun) AS BIGINT) AS waits, CAST(max(queue) AS BIGINT) AS peak_queue,
       first(moment ORDER BY queue DESC, moment) AS peak_at,
       CAST(sum(lasts) FILTER (queue > 0) AS BIGINT) AS queue_seconds,
       sum(queue * lasts) / queue_seconds AS mean_queue
FROM levels
GROUP BY cdporto
