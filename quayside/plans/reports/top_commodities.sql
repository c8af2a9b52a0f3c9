WITH contributions AS (
    SELECT berthing_seq, code, weight
    FROM cargo_fact JOIN typed_items USING (source_year, idcarga)
    WHERE carga_geral_acondicionamento = 'Conteinerizada'
    UNION ALL
    SELECT berthing_seq, cdmercadoria[1], vlpesocargabruta
    FROM cargo_fact
    WHERE carga_geral_acondicionamento IS DISTINCT FROM 'Conteinerizada'
), totals AS (
    SELECT upper(trim(regiao_geografica, ' ')) AS region, ano, code, sum(weight) AS weight,
           count(*) AS entries
    FROM contributions c JOIN typed_berthings ON seq = berthing_seq
    WHERE code IS NOT NULL AND c.weight IS NOT NULL
    GROUP BY ALL
)
SELECT region, ano,
       CAST(row_number() OVER (PARTITION BY region, ano ORDER BY weight DESC, code) AS INTEGER) AS rank_no,
       code, weight, entries
FROM totals
QUALIFY rank_no <= 10
