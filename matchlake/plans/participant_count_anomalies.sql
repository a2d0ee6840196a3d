WITH {{match_base}},
a AS (SELECT matchid, count(*) AS players FROM fact_rows GROUP BY matchid),
j AS (SELECT m.matchid, m.queueid, coalesce(a.players, 0) AS players FROM match_rows m LEFT JOIN a USING (matchid))
SELECT matchid, queueid, players FROM j
WHERE NOT CASE WHEN queueid IN ('1700', '1750') THEN players = 16
               WHEN queueid = '1810' THEN players BETWEEN 1 AND 4
               ELSE players = 10 END
