SELECT cargo_seq, berthing_seq, code, source_year, CAST(min(place) AS INTEGER) AS first_position,
       CAST(count(*) AS INTEGER) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY cargo_seq, berthing_seq) AS share
FROM (
    SELECT cargo_seq, berthing_seq, source_year, unnest(cdmercadoria) AS code,
           generate_subscripts(cdmercadoria, 1) AS place
    FROM cargo_fact
)
WHERE code IS NOT NULL
GROUP BY cargo_seq, berthing_seq, code, source_year
