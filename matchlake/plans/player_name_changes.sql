WITH {{match_base}},
occ AS (
  SELECT DISTINCT json_extract_string(p, '$.puuid') AS puuid, matchid, match_time, doc_seq, pos,
         json_extract_string(p, '$.riotIdGameName') AS gamename, json_extract_string(p, '$.riotIdTagline') AS tagline
  FROM (SELECT doc_seq, matchid, match_time, unnest(plist) AS p, generate_subscripts(plist, 1) AS pos FROM valid_docs)
),
o AS (
  SELECT *, lag(gamename) OVER w AS pg, lag(tagline) OVER w AS pt, row_number() OVER w AS rn FROM occ
  WINDOW w AS (PARTITION BY puuid ORDER BY match_time NULLS FIRST, doc_seq, pos)
)
SELECT puuid, matchid, match_time, pg AS old_gamename, pt AS old_tagline, gamename AS new_gamename, tagline AS new_tagline
FROM o WHERE rn > 1 AND (pg IS DISTINCT FROM gamename OR pt IS DISTINCT FROM tagline)
