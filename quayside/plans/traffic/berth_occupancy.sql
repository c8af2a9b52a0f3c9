WITH months AS (
    SELECT *, unnest(range(CAST(date_trunc('month', berthed_at) AS TIMESTAMP), left_at, INTERVAL 1 MONTH))
              AS first_day
    FROM latest_berthings
    WHERE cdberco IS NOT NULL AND berthed_at < left_at
), pieces AS (
    SELECT cdberco, first_day, seq, greatest(berthed_at, first_day) AS opens,
           least(left_at, first_day + INTERVAL 1 MONTH) AS closes
    FROM months
), trimmed AS (
    SELECT *, greatest(opens, max(closes) OVER (
        PARTITION BY cdberco, first_day ORDER BY opens, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS uncovered_from
    FROM pieces
)
SELECT cdberco, CAST(first_day AS DATE) AS month_start, count(*) AS stays,
       CAST(sum(greatest(date_diff('second', uncovered_from, closes), 0)) AS BIGINT) AS occupied_seconds,
       CAST(sum(date_diff('second', opens, closes)) AS BIGINT) AS stay_seconds,
       occupied_seconds / date_diff('second', first_day, first_day + INTERVAL 1 MONTH) AS occupancy
FROM trimmed
GROUP BY cdberco, first_day
