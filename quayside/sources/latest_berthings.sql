SELECT * FROM dated_berthings
WHERE idatracacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_year, idatracacao ORDER BY received_at DESC, seq DESC) = 1
