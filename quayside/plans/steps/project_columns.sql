SELECT seq, idatracacao, source_year, mes, ano FROM typed_berthings
