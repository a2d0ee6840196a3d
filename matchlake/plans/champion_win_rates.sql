WITH {{match_base}},
a AS (
  SELECT match_queueid AS queueid, championid, count(*) AS games, count(*) FILTER (WHERE win) AS wins
  FROM fact_rows WHERE NOT masked GROUP BY 1, 2
)
SELECT queueid, championid, games, wins, CAST(wins AS DOUBLE) / games AS win_rate,
       CAST(games AS DOUBLE) / sum(games) OVER (PARTITION BY queueid) AS pick_rate
FROM a
