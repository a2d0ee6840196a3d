WITH {{match_base}},
stale AS (SELECT puuid FROM player_state
          WHERE last_date_processed IS NULL OR datediff('day', last_date_processed, DATE '2026-07-01') > 10),
h AS (SELECT DISTINCT puuid, matchid FROM match_history WHERE puuid IN (SELECT puuid FROM stale)),
r AS (
  SELECT puuid, matchid, CAST(row_number() OVER (PARTITION BY puuid
           ORDER BY TRY_CAST(string_split(matchid, '_')[-1] AS BIGINT) DESC NULLS LAST, matchid) - 1 AS INTEGER) AS rank
  FROM h
)
SELECT puuid, matchid, rank FROM r
WHERE rank < 20 AND NOT EXISTS (SELECT 1 FROM participant_facts f WHERE f.puuid = r.puuid AND f.matchid = r.matchid)
