SELECT seq, source_year, received_at, idatracacao,
       waiting.number AS tesperaatracacao, at_berth.number AS tatracado,
       CASE WHEN observacao NOT IN (FROM missing_tokens) THEN observacao END AS observacao
FROM tempos_atracacao t
LEFT JOIN number_values waiting ON waiting.raw_value = t.tesperaatracacao
LEFT JOIN number_values at_berth ON at_berth.raw_value = t.tatracado
