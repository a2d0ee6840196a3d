WITH {{match_base}},
seeds AS (SELECT DISTINCT a.puuid FROM (SELECT DISTINCT gamename, replace(tagline, '#', '') AS tagline FROM seed_accounts) s JOIN accounts a ON a.gamename = s.gamename AND a.tagline = s.tagline),
h AS (SELECT DISTINCT puuid, matchid FROM match_history WHERE puuid IN (SELECT puuid FROM seeds)),
r AS (
  SELECT puuid, matchid, CAST(row_number() OVER (PARTITION BY puuid
           ORDER BY TRY_CAST(string_split(matchid, '_')[-1] AS BIGINT) DESC NULLS LAST, matchid) - 1 AS INTEGER) AS rank
  FROM h
),
f AS (
  SELECT r.*, CAST(rank // 100 AS INTEGER) AS page,
         EXISTS (SELECT 1 FROM participant_facts k WHERE k.puuid = r.puuid AND k.matchid = r.matchid) AS known
  FROM r
),
stop AS (
  SELECT puuid, min(page) AS stop_page FROM (
    SELECT puuid, page, count(*) FILTER (WHERE NOT known) AS unseen FROM f GROUP BY 1, 2) WHERE unseen = 0 GROUP BY 1
),
paged AS (SELECT f.*, stop.stop_page FROM f LEFT JOIN stop USING (puuid))
SELECT puuid, matchid, rank, page FROM paged WHERE NOT known AND (stop_page IS NULL OR page < stop_page)
