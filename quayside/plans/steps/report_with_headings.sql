SELECT localizacao AS "Localização", numero_atracacoes AS "Número de Atracações",
       tempo_espera_medio AS "Tempo de espera médio", tempo_atracado_medio AS "Tempo atracado médio",
       mes AS "Mes", ano AS "Ano"
FROM report_by_union
