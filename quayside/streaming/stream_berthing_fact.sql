SELECT b.seq AS berthing_seq, t.seq AS times_seq, source_year, idatracacao, ano, mes, sguf,
       regiao_geografica, tesperaatracacao, tatracado
FROM typed_berthings b JOIN typed_durations t USING (source_year, idatracacao)
WHERE source_year BETWEEN 2017 AND 2019
  AND t.received_at BETWEEN b.received_at - INTERVAL 720 HOUR AND b.received_at + INTERVAL 720 HOUR
