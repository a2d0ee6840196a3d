WITH {{match_base}},
occ AS (
  SELECT json_extract_string(p, '$.puuid') AS puuid, json_extract_string(p, '$.riotIdGameName') AS gamename,
         json_extract_string(p, '$.riotIdTagline') AS tagline, doc_seq, pos
  FROM (SELECT doc_seq, unnest(plist) AS p, generate_subscripts(plist, 1) AS pos FROM valid_docs)
),
batch_players AS (
  SELECT puuid, gamename, tagline FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY doc_seq DESC, pos DESC) AS rn FROM occ) WHERE rn = 1
),
stored_players AS (
  SELECT coalesce(s.puuid, b.puuid) AS puuid FROM player_state s FULL OUTER JOIN batch_players b ON s.puuid = b.puuid
),
rejects AS (SELECT DISTINCT doc_seq, body FROM classified WHERE reason IS NOT NULL)
SELECT 'players' AS table_name, count(*) AS row_count FROM stored_players
UNION ALL SELECT 'matches', count(*) FROM match_rows
UNION ALL SELECT 'match_participants', count(*) FROM participant_facts
UNION ALL SELECT 'participant_items', count(*) FROM participant_item_rows
UNION ALL SELECT 'rejects', count(*) FROM rejects
