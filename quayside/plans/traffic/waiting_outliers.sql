SELECT berthing_seq, times_seq, cdporto, tipo_navegacao, tesperaatracacao,
       quantile_disc(tesperaatracacao, 0.25) OVER w AS q1,
       quantile_disc(tesperaatracacao, 0.75) OVER w AS q3
FROM berthing_fact
WHERE cdporto IS NOT NULL AND tesperaatracacao >= 0
WINDOW w AS (PARTITION BY cdporto, tipo_navegacao)
QUALIFY count(*) OVER w >= 8 AND tesperaatracacao > q3 + 3 * (q3 - q1)
