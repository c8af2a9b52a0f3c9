WITH latest_cargo AS (
    SELECT * FROM cargo_contents
    WHERE idcarga IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_year, idcarga ORDER BY received_at DESC, seq DESC) = 1
), tonnage AS (
    SELECT source_year, idatracacao, sum(peso_liquido) AS tonnes FROM latest_cargo GROUP BY ALL
)
SELECT cdporto, ano, count(*) AS berthings, sum(tatracado) AS berth_hours, sum(tonnes) AS net_weight,
       CAST(sum(tonnes) AS DOUBLE) / CAST(sum(tatracado) AS DOUBLE) AS tonnes_per_hour
FROM latest_berthings
JOIN latest_durations USING (source_year, idatracacao)
JOIN tonnage USING (source_year, idatracacao)
WHERE source_year BETWEEN 2017 AND 2019 AND tatracado > 0 AND tonnes IS NOT NULL
GROUP BY ALL
