SELECT b.seq AS berthing_seq, t.seq AS times_seq,
       b.* EXCLUDE (seq, source_year, received_at, observacao), b.observacao AS observacao_x,
       tesperaatracacao, tatracado, t.observacao AS observacao_y, b.source_year
FROM typed_berthings b
JOIN typed_durations t ON b.source_year = t.source_year AND b.idatracacao = t.idatracacao
WHERE b.source_year BETWEEN 2017 AND 2019
