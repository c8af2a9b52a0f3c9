SELECT *, EXISTS (
    FROM landing_files f
    WHERE f.feed_id = m.feed_id AND f.file_name = m.file_name AND http_status = 200
) AS delivered
FROM build_manifest m
