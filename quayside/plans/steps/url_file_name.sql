SELECT *, string_split(url, '/')[-1] AS file_name FROM link_lists
