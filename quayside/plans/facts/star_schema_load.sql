WITH lines AS (
    SELECT * FROM typed_berthings WHERE source_year BETWEEN 2017 AND 2019
), port_names AS (
    SELECT cdporto, nome_porto FROM lines WHERE nome_porto IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cdporto ORDER BY count(*) DESC, nome_porto) = 1
), port_states AS (
    SELECT cdporto, sguf FROM lines WHERE sguf IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cdporto ORDER BY count(*) DESC, sguf) = 1
), facts AS (
    SELECT cdporto, ano, mes, times_seq, tatracado FROM berthing_fact
    UNION ALL BY NAME
    SELECT cdporto, f.ano, f.mes, cargo_seq, peso_liquido
    FROM cargo_fact f JOIN lines ON seq = berthing_seq
)
SELECT cdporto, ano, month_no, nome_porto, sguf, count(times_seq) AS berthing_rows,
       count(cargo_seq) AS cargo_rows, sum(tatracado) AS berth_hours, sum(peso_liquido) AS net_weight
FROM facts
LEFT JOIN month_numbers USING (mes)
LEFT JOIN port_names USING (cdporto)
LEFT JOIN port_states USING (cdporto)
GROUP BY ALL
