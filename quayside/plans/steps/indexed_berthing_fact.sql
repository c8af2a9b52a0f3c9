SELECT row_number() OVER (PARTITION BY source_year ORDER BY berthing_seq, times_seq) - 1 AS row_index, *
FROM berthing_fact
