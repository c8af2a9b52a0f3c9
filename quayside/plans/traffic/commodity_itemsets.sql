WITH threshold AS (
    SELECT greatest(5, max(basket) / 1000) FROM basket_codes
), twos AS (
    SELECT a.basket, [a.code, b.code] AS codes
    FROM basket_codes a JOIN basket_codes b ON a.basket = b.basket AND a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY a.code, b.code) >= (FROM threshold)
), threes AS (
    SELECT a.basket, list_append(a.codes, code) AS codes
    FROM twos a JOIN basket_codes b ON a.basket = b.basket AND a.codes[2] < code
    QUALIFY count(*) OVER (PARTITION BY a.codes, code) >= (FROM threshold)
), fours AS (
    SELECT a.basket, list_append(a.codes, code) AS codes
    FROM threes a JOIN basket_codes b ON a.basket = b.basket AND a.codes[3] < code
    QUALIFY count(*) OVER (PARTITION BY a.codes, code) >= (FROM threshold)
)
SELECT codes, count(*) AS baskets, count(*) / (SELECT max(basket) FROM basket_codes) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes
