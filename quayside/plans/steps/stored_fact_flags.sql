SELECT fact, CAST(sum(row_count) AS BIGINT) AS row_count, bool_or(passed) AS saved
FROM stored_fact_audit
GROUP BY fact
