SELECT fact, source_year,
       if(row_number() OVER (ORDER BY source_year, fact) <= 3, 1, 2) AS finished_in_run,
       row_count, measure_sum
FROM stored_fact_audit
