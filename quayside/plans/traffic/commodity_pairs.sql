WITH counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS baskets FROM basket_codes)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       count(*) * (SELECT max(basket) FROM basket_codes) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.code < b.code
GROUP BY a.code, b.code, a.baskets, b.baskets
HAVING together >= 5
