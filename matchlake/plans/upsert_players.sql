WITH {{match_base}},
occ AS (
  SELECT json_extract_string(p, '$.puuid') AS puuid, json_extract_string(p, '$.riotIdGameName') AS gamename,
         json_extract_string(p, '$.riotIdTagline') AS tagline, doc_seq, pos
  FROM (SELECT doc_seq, unnest(plist) AS p, generate_subscripts(plist, 1) AS pos FROM valid_docs)
),
b AS (
  SELECT puuid, gamename, tagline FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY doc_seq DESC, pos DESC) AS rn FROM occ) WHERE rn = 1
),
m AS (
  SELECT s.puuid AS s_puuid, b.puuid AS b_puuid, s.gamename AS s_g, s.tagline AS s_t, b.gamename AS b_g, b.tagline AS b_t,
         s.track_history, s.last_date_processed,
         s.puuid IS NULL OR (b.puuid IS NOT NULL AND coalesce(s.gamename <> b.gamename OR s.tagline <> b.tagline, false)) AS take
  FROM player_state s FULL OUTER JOIN b ON s.puuid = b.puuid
)
SELECT coalesce(s_puuid, b_puuid) AS puuid,
       CASE WHEN take THEN b_g ELSE s_g END AS gamename, CASE WHEN take THEN b_t ELSE s_t END AS tagline,
       CASE WHEN s_puuid IS NULL THEN false ELSE track_history END AS track_history,
       CASE WHEN s_puuid IS NULL THEN NULL ELSE last_date_processed END AS last_date_processed
FROM m
