SELECT * FROM fact_database_append WHERE fact = 'fato_atracacao'
