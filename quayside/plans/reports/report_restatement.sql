SELECT localizacao, ano, mes, count(*) FILTER (early) AS count_before, count(*) AS count_after,
       CAST(sum(tesperaatracacao) FILTER (early) AS DOUBLE)
           / count(tesperaatracacao) FILTER (early) AS waiting_before,
       CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS waiting_after,
       CAST(sum(tatracado) FILTER (early) AS DOUBLE)
           / count(tatracado) FILTER (early) AS berth_before,
       CAST(sum(tatracado) AS DOUBLE) / count(tatracado) AS berth_after
FROM (
    SELECT f.*, greatest(b.received_at, t.received_at) < TIMESTAMP '2020-01-01' AS early
    FROM berthing_fact f
    JOIN atracacao b ON b.seq = berthing_seq
    JOIN tempos_atracacao t ON t.seq = times_seq
)
JOIN scoped_berthings USING (berthing_seq)
WHERE ano BETWEEN 2018 AND 2019
GROUP BY ALL
HAVING count_before <> count_after
