WITH {{match_base}},
a AS (
  SELECT matchid, count(*) AS players, CAST(sum(kills) AS BIGINT) AS total_kills,
         bool_or(championid IS NULL) AS masked, count(*) FILTER (WHERE win) AS winners
  FROM fact_rows GROUP BY matchid
)
SELECT m.matchid, coalesce(a.players, 0) AS players, a.total_kills, coalesce(a.masked, false) AS masked,
       coalesce(a.winners, 0) AS winners
FROM match_rows m LEFT JOIN a USING (matchid)
