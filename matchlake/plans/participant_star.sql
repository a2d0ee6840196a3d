WITH {{match_base}}, {{catalog_base}},
occ AS (
  SELECT json_extract_string(p, '$.puuid') AS puuid, json_extract_string(p, '$.riotIdGameName') AS gamename,
         json_extract_string(p, '$.riotIdTagline') AS tagline, doc_seq, pos
  FROM (SELECT doc_seq, unnest(plist) AS p, generate_subscripts(plist, 1) AS pos FROM valid_docs)
),
b AS (SELECT puuid, gamename, tagline FROM (
        SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY doc_seq DESC, pos DESC) AS rn FROM occ) WHERE rn = 1),
pl AS (
  SELECT coalesce(s.puuid, b.puuid) AS puuid,
         CASE WHEN s.puuid IS NULL OR coalesce(s.gamename <> b.gamename OR s.tagline <> b.tagline, false) THEN b.gamename ELSE s.gamename END AS gamename,
         CASE WHEN s.puuid IS NULL OR coalesce(s.gamename <> b.gamename OR s.tagline <> b.tagline, false) THEN b.tagline ELSE s.tagline END AS tagline,
         CASE WHEN s.puuid IS NULL THEN false ELSE s.track_history END AS track_history
  FROM player_state s FULL OUTER JOIN b ON s.puuid = b.puuid
),
f AS (SELECT *, CASE WHEN TRY_CAST(match_queueid AS INTEGER) = 710 THEN 700 ELSE TRY_CAST(match_queueid AS INTEGER) END AS qk FROM fact_rows)
SELECT f.participantid, f.puuid, f.matchid, pl.gamename, pl.tagline, pl.track_history, f.match_time, f.duration, f.gameversion,
       f.championid, c.champion_name, f.qk AS queue_id, q.queue_name, q.queue_description, f.win
FROM f LEFT JOIN pl USING (puuid) LEFT JOIN catalog_champions c USING (championid) LEFT JOIN catalog_queues q ON q.queueid = f.qk
