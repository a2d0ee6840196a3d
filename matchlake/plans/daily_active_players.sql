WITH {{match_base}}
SELECT day, count(DISTINCT puuid) AS active_players, count(DISTINCT matchid) AS matches
FROM fact_rows WHERE day IS NOT NULL GROUP BY day
