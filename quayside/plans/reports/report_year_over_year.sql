WITH months AS (
    SELECT localizacao, ano, month_no, count(*) AS n,
           CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS waiting
    FROM berthing_fact JOIN scoped_berthings USING (berthing_seq) JOIN month_numbers USING (mes)
    GROUP BY ALL
), grid AS (
    SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS month_no
    FROM (
        SELECT *, unnest([2018, 2019]) AS ano
        FROM (VALUES ('Ceará'), ('Nordeste'), ('Brasil')) v (localizacao)
    )
)
SELECT g.*, coalesce(now.n, 0) AS berthings, coalesce(was.n, 0) AS previous_berthings,
       (coalesce(now.n, 0) - was.n) / was.n AS berthings_change,
       now.waiting AS mean_waiting, was.waiting AS previous_mean_waiting
FROM grid g
LEFT JOIN months now
  ON now.localizacao = g.localizacao AND now.ano = g.ano AND now.month_no = g.month_no
LEFT JOIN months was
  ON was.localizacao = g.localizacao AND was.ano = g.ano - 1 AND was.month_no = g.month_no
