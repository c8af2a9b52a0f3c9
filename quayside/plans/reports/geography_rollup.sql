SELECT CASE grouping(region, state, cdporto)
           WHEN 0 THEN 'port' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country'
       END AS area_level,
       if(grouping(month_no) = 1, 'year', 'month') AS period_level,
       region, state, cdporto, ano, month_no, count(*) AS berthings,
       CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS mean_waiting,
       CAST(sum(tatracado) AS DOUBLE) / count(tatracado) AS mean_berth
FROM (
    SELECT *, upper(regiao_geografica) AS region, upper(sguf) AS state
    FROM berthing_fact LEFT JOIN month_numbers USING (mes)
    WHERE ano BETWEEN 2018 AND 2019
)
GROUP BY ROLLUP (region, state, cdporto), ano, ROLLUP (month_no)
