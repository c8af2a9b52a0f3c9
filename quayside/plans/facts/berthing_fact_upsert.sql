SELECT source_year, idatracacao, b.seq AS berthing_seq, t.seq AS times_seq, ano, mes, sguf,
       regiao_geografica, tesperaatracacao, tatracado,
       greatest(b.received_at, t.received_at) AS updated_at
FROM latest_berthings b
JOIN latest_durations t USING (source_year, idatracacao)
WHERE source_year BETWEEN 2017 AND 2019
