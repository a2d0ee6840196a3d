WITH {{match_base}}
SELECT championid, participant_role, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists, avg(gold_earned) AS avg_gold
FROM fact_rows WHERE NOT masked AND participant_role IS NOT NULL AND participant_role <> ''
GROUP BY 1, 2
