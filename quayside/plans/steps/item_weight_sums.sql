SELECT source_year, idcarga, total_weight FROM container_totals
