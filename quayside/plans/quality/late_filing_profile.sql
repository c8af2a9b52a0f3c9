SELECT ano, month_no, count(*) AS berthings, count(*) FILTER (ano <> source_year) AS other_year,
       count(*) - count(left_at) AS undated,
       count(*) FILTER (received_at <= left_at + INTERVAL 7 DAY) AS within_7_days,
       count(*) FILTER (received_at <= left_at + INTERVAL 30 DAY) AS within_30_days,
       count(*) FILTER (received_at <= left_at + INTERVAL 180 DAY) AS within_180_days
FROM (
    SELECT * FROM dated_berthings
    WHERE idatracacao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_year, idatracacao ORDER BY received_at, seq) = 1
)
LEFT JOIN month_numbers USING (mes)
GROUP BY ALL
