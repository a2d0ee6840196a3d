WITH {{match_base}},
f AS (
  SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY match_time, matchid) AS rn,
         row_number() OVER (PARTITION BY puuid, win ORDER BY match_time, matchid) AS rw
  FROM fact_rows WHERE match_time IS NOT NULL
),
runs AS (SELECT puuid, win, rn - rw AS grp, count(*) AS len, max(rn) AS last FROM f GROUP BY 1, 2, 3)
SELECT puuid, CAST(coalesce(max(len) FILTER (WHERE win), 0) AS INTEGER) AS longest_win_streak,
       CAST(coalesce(max(len) FILTER (WHERE NOT win), 0) AS INTEGER) AS longest_loss_streak,
       CAST(arg_max(CASE WHEN win THEN len ELSE -len END, last) AS INTEGER) AS current_streak
FROM runs GROUP BY puuid
