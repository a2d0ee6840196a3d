WITH {{match_base}}
SELECT date_trunc('hour', epoch_ms(match_time)) AS hour, championid, count(*) AS picks, count(*) FILTER (WHERE win) AS wins
FROM fact_rows WHERE NOT masked GROUP BY 1, 2
