SELECT source_year, idcarga, codes FROM container_totals
