WITH {{match_base}},
t AS (SELECT puuid FROM player_state WHERE track_history),
p AS (SELECT DISTINCT h.puuid, h.matchid FROM match_history h JOIN t USING (puuid)),
c AS (
  SELECT p.puuid, count(*) AS listed, count(f.matchid) AS stored
  FROM p LEFT JOIN participant_facts f ON f.puuid = p.puuid AND f.matchid = p.matchid GROUP BY 1
)
SELECT t.puuid, coalesce(c.listed, 0) AS listed, coalesce(c.stored, 0) AS stored,
       CASE WHEN coalesce(c.listed, 0) > 0 THEN CAST(c.stored AS DOUBLE) / c.listed END AS share
FROM t LEFT JOIN c USING (puuid)
