WITH candidates AS (
    SELECT *, unnest((SELECT list(DISTINCT s) FROM report_scopes s), recursive := true)
    FROM berthing_fact
    WHERE ano BETWEEN 2018 AND 2019
)
SELECT DISTINCT localizacao, count(*) AS numero_atracacoes,
       CAST(sum(tesperaatracacao) AS DOUBLE) / count(tesperaatracacao) AS tempo_espera_medio,
       CAST(sum(tatracado) AS DOUBLE) / count(tatracado) AS tempo_atracado_medio, mes, ano
FROM candidates
WHERE (sguf_like IS NULL OR sguf ILIKE sguf_like)
  AND (regiao_like IS NULL OR regiao_geografica ILIKE regiao_like)
GROUP BY localizacao, sguf_like, regiao_like, ano, mes
