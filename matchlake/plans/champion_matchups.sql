WITH {{match_base}},
t AS (SELECT matchid, win, participant_role, championid FROM fact_rows
      WHERE NOT masked AND participant_role IS NOT NULL AND participant_role <> '')
SELECT a.championid AS champion, b.championid AS opponent, count(*) AS games, count(*) FILTER (WHERE a.win) AS wins
FROM t a JOIN t b ON a.matchid = b.matchid AND a.participant_role = b.participant_role AND a.win <> b.win
GROUP BY 1, 2
