WITH flows AS (
    SELECT ano, origem, destino, count(*) AS cargo_rows, sum(peso_liquido) AS net_weight
    FROM cargo_fact
    WHERE origem IS NOT NULL AND destino IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, f.cargo_rows / sum(f.cargo_rows) OVER (PARTITION BY f.ano, f.origem) AS origin_share,
       back.net_weight AS return_weight
FROM flows f
LEFT JOIN flows back
  ON back.ano IS NOT DISTINCT FROM f.ano AND back.origem = f.destino AND back.destino = f.origem
