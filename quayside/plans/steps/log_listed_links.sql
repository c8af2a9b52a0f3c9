SELECT replace(replace(url, chr(13), '%0D'), chr(10), '%0A') AS url FROM link_lists
