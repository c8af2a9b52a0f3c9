SELECT berthing_seq, times_seq, source_year, idatracacao, mes, sguf, nome_porto, observacao_x,
       tesperaatracacao, tatracado, observacao_y
FROM berthing_fact
