SELECT file_id, feed_id, file_name, contains(file_name, '.zip') AS is_archive FROM landing_files
