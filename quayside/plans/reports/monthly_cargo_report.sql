SELECT localizacao, ano, month_no, count(*) AS cargo_rows,
       count(DISTINCT (source_year, idatracacao)) AS berthings,
       sum(vlpesocargabruta) AS gross_weight, sum(peso_liquido) AS net_weight,
       count(*) - count(peso_liquido) AS unknown_net_rows,
       count(*) FILTER (carga_geral_acondicionamento = 'Conteinerizada') / count(*) AS container_share
FROM cargo_fact JOIN scoped_berthings USING (berthing_seq) LEFT JOIN month_numbers USING (mes)
WHERE ano BETWEEN 2018 AND 2019
GROUP BY ALL
