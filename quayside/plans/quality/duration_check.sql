WITH measures AS (
    SELECT berthing_seq, times_seq, unnest(['tesperaatracacao', 'tatracado']) AS measure,
           unnest([tesperaatracacao, tatracado]) AS reported_hours,
           unnest([
               date_diff('second', arrived_at, berthed_at), date_diff('second', berthed_at, left_at)
           ]) AS elapsed_seconds
    FROM berthing_fact JOIN dated_berthings ON seq = berthing_seq
)
SELECT berthing_seq, times_seq, measure,
       CASE WHEN reported_hours < 0 THEN 'negative' WHEN elapsed_seconds < 0 THEN 'dates_reversed'
            WHEN abs(reported_hours * 3600 - elapsed_seconds) > 90 THEN 'mismatch' END AS problem,
       reported_hours, elapsed_seconds
FROM measures
WHERE problem IS NOT NULL
