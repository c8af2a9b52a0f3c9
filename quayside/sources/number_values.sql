SELECT DISTINCT raw_value, TRY_CAST(replace(raw_value, ',', '.') AS DECIMAL(28, 10)) AS number
FROM published_numbers
WHERE regexp_full_match(raw_value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
