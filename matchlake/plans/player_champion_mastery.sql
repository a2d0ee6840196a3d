WITH {{match_base}}
SELECT puuid, championid, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       CAST(sum(kills) + sum(assists) AS DOUBLE) / greatest(sum(deaths), 1) AS kda, max(match_time) AS last_played
FROM fact_rows WHERE NOT masked GROUP BY 1, 2
