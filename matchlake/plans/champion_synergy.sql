WITH {{match_base}},
two AS (SELECT matchid FROM fact_rows GROUP BY matchid HAVING count(DISTINCT win) = 2),
t AS (SELECT DISTINCT matchid, win, championid FROM fact_rows JOIN two USING (matchid)
      WHERE NOT masked AND championid IS NOT NULL)
SELECT a.championid AS champion_a, b.championid AS champion_b, count(*) AS games, count(*) FILTER (WHERE a.win) AS wins,
       CAST(count(*) FILTER (WHERE a.win) AS DOUBLE) / count(*) AS win_rate
FROM t a JOIN t b ON a.matchid = b.matchid AND a.win = b.win AND a.championid < b.championid
GROUP BY 1, 2
