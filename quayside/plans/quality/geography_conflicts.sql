WITH pairs AS (
    SELECT upper(trim(sguf, ' ')) AS state, upper(trim(regiao_geografica, ' ')) AS region,
           count(*) AS line_count
    FROM typed_berthings
    WHERE sguf IS NOT NULL
    GROUP BY ALL
)
SELECT state, region,
       first_value(region) OVER (
           PARTITION BY state ORDER BY region IS NULL, line_count DESC, region
       ) AS usual_region,
       line_count, line_count / sum(line_count) OVER (PARTITION BY state) AS share
FROM pairs
QUALIFY region IS DISTINCT FROM usual_region
