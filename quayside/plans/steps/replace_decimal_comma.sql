SELECT *, replace(raw_value, ',', '.') AS pointed_value FROM published_numbers
