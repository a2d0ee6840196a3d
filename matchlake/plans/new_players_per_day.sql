WITH {{match_base}},
f AS (SELECT puuid, min(day) AS day FROM fact_rows GROUP BY puuid)
SELECT day, count(*) AS new_players FROM f WHERE day IS NOT NULL GROUP BY day
