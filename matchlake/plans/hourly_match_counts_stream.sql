WITH {{match_base}}
SELECT date_trunc('hour', epoch_ms(match_time)) AS hour, queueid, count(*) AS matches FROM match_rows GROUP BY 1, 2
