WITH editions AS (
    SELECT * FROM (VALUES
        (2017, TIMESTAMP '2018-02-01'), (2018, TIMESTAMP 'infinity'), (2019, TIMESTAMP '2020-02-01')
    ) v (source_year, cutoff)
), weights AS (
    SELECT source_year, idcarga, CASE WHEN count(weight) = count(*) THEN sum(weight) END AS total
    FROM typed_items JOIN editions USING (source_year)
    WHERE received_at < cutoff
    GROUP BY ALL
), fact AS (
    SELECT source_year, ano, mes,
           if(carga_geral_acondicionamento = 'Conteinerizada', total, vlpesocargabruta) AS net
    FROM typed_cargo c
    JOIN typed_berthings b USING (source_year, idatracacao)
    JOIN editions USING (source_year)
    LEFT JOIN weights USING (source_year, idcarga)
    WHERE c.received_at < cutoff AND b.received_at < cutoff
)
SELECT source_year, ano, mes, count(*) AS row_count, sum(net) AS net_weight,
       count(*) - count(net) AS null_weights
FROM fact
GROUP BY ALL
