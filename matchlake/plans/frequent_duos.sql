WITH {{match_base}},
two AS (SELECT matchid FROM fact_rows GROUP BY matchid HAVING count(DISTINCT win) = 2),
t AS (SELECT matchid, win, puuid FROM fact_rows JOIN two USING (matchid))
SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS games, count(*) FILTER (WHERE a.win) AS wins
FROM t a JOIN t b ON a.matchid = b.matchid AND a.win = b.win AND a.puuid < b.puuid
GROUP BY 1, 2 HAVING count(*) >= 5
