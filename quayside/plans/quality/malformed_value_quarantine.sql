SELECT * EXCLUDE (number)
FROM parse_number
WHERE number IS NULL AND raw_value NOT IN (FROM missing_tokens)
