WITH listed AS (
    SELECT feed_id, file_name, count(*) AS listings FROM url_file_name GROUP BY ALL
), fetched AS (
    SELECT feed_id, file_name, count(*) AS tries, count(*) FILTER (http_status = 200) AS good,
           arg_max(http_status, file_id) AS last_status
    FROM landing_files
    GROUP BY ALL
)
SELECT feed_id, file_name, coalesce(listings, 0) AS times_listed, coalesce(tries, 0) AS attempts,
       coalesce(good, 0) AS good_attempts, last_status,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN tries IS NULL THEN 'not_fetched'
            WHEN good = 0 THEN 'refused' ELSE 'delivered' END AS verdict
FROM listed FULL JOIN fetched USING (feed_id, file_name)
WHERE feed_id IN (SELECT feed_id FROM feeds WHERE link_source = 'list')
