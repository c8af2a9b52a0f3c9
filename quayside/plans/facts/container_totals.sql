SELECT source_year, idcarga, count(*) AS item_count, list(code ORDER BY seq) AS codes,
       CASE WHEN count(weight) = count(*) THEN sum(weight) END AS total_weight,
       sum(weight) AS known_weight
FROM typed_items
WHERE idcarga IS NOT NULL
GROUP BY ALL
