SELECT * EXCLUDE (numero_atracacoes) FROM monthly_measures
