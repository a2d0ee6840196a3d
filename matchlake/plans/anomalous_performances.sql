WITH {{match_base}},
f AS (SELECT participantid, puuid, matchid, CAST(kills + assists AS DOUBLE) / greatest(deaths, 1) AS score
      FROM fact_rows WHERE NOT masked),
s AS (SELECT puuid, avg(score) AS m, stddev_pop(score) AS sd FROM f GROUP BY puuid HAVING count(*) >= 10)
SELECT f.participantid, f.puuid, f.matchid, f.score, (f.score - s.m) / s.sd AS z
FROM f JOIN s USING (puuid) WHERE s.sd > 0 AND abs((f.score - s.m) / s.sd) > 3
