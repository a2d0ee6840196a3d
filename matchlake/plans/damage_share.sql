WITH {{match_base}},
two AS (SELECT matchid FROM fact_rows GROUP BY matchid HAVING count(DISTINCT win) = 2),
t AS (
  SELECT f.*, CAST(sum(damage_dealt_to_champions) OVER (PARTITION BY f.matchid, win) AS BIGINT) AS team_damage
  FROM fact_rows f JOIN two USING (matchid)
)
SELECT participantid, team_damage,
       CASE WHEN team_damage <> 0 THEN CAST(damage_dealt_to_champions AS DOUBLE) / team_damage END AS share
FROM t WHERE NOT masked
