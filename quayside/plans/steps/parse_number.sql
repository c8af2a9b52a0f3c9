SELECT * FROM published_numbers LEFT JOIN number_values USING (raw_value)
