SELECT ano, mes, count(idatracacao) AS numero_atracacoes,
       CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS tempo_espera_medio,
       CAST(sum(tatracado) AS DOUBLE) / count(tatracado) AS tempo_atracado_medio
FROM berthing_fact
GROUP BY ALL
