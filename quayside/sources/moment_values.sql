SELECT text, try_strptime(text, '%d/%m/%Y %H:%M:%S') AS moment
FROM (SELECT DISTINCT unnest([data_chegada, data_atracacao, data_desatracacao]) AS text FROM atracacao)
WHERE strftime(moment, '%d/%m/%Y %H:%M:%S') = text
