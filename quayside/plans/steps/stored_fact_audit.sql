WITH totals AS (
    SELECT fact, source_year, count(*) AS lines, count(DISTINCT id) AS ids, sum(measure) AS total,
           count(measure) AS known
    FROM both_facts
    GROUP BY ALL
), units AS (
    SELECT fact, unnest([2017, 2018, 2019]) AS source_year
    FROM (VALUES ('fato_atracacao'), ('fato_carga')) v (fact)
)
SELECT fact, source_year, coalesce(lines, 0) AS row_count, coalesce(ids, 0) AS distinct_ids,
       total AS measure_sum, coalesce(lines - known, 0) AS measure_nulls, lines IS NOT NULL AS passed
FROM units LEFT JOIN totals USING (fact, source_year)
