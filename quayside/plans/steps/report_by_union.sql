SELECT localizacao, count(idatracacao) AS numero_atracacoes,
       CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS tempo_espera_medio,
       CAST(sum(tatracado) AS DOUBLE) / count(tatracado) AS tempo_atracado_medio, mes, ano
FROM berthing_fact JOIN scoped_berthings USING (berthing_seq)
WHERE ano BETWEEN 2018 AND 2019
GROUP BY ALL
