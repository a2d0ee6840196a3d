WITH {{match_base}}, {{catalog_base}},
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
, checks AS (
  SELECT 'players' AS table_name, 'puuid' AS column_name, puuid AS value, 78 AS width FROM batch_players
  UNION ALL SELECT 'players', 'gamename', gamename, 23 FROM batch_players
  UNION ALL SELECT 'players', 'tagline', tagline, 5 FROM batch_players
  UNION ALL SELECT 'matches', 'matchid', matchid, 14 FROM match_rows
  UNION ALL SELECT 'matches', 'queueid', queueid, 32 FROM match_rows
  UNION ALL SELECT 'matches', 'gameversion', gameversion, 30 FROM match_rows
  UNION ALL SELECT 'champions', 'champion_name', champion_name, 50 FROM catalog_champions
  UNION ALL SELECT 'champions', 'champion_title', champion_title, 100 FROM catalog_champions
  UNION ALL SELECT 'champion_tags', 'champion_tag', tag, 20 FROM tag_pairs WHERE build = 'version' AND kind = 'champion'
  UNION ALL SELECT 'queue_ids', 'queue_name', queue_name, 100 FROM catalog_queues
  UNION ALL SELECT 'queue_ids', 'queue_description', queue_description, 500 FROM catalog_queues
  UNION ALL SELECT 'match_participants', 'participantid', participantid, 92 FROM participant_facts
  UNION ALL SELECT 'match_participants', 'puuid', puuid, 78 FROM participant_facts
  UNION ALL SELECT 'match_participants', 'matchid', matchid, 14 FROM participant_facts
  UNION ALL SELECT 'match_participants', 'participant_role', participant_role, 10 FROM participant_facts
  UNION ALL SELECT 'items', 'item_name', item_name, 150 FROM catalog_items
  UNION ALL SELECT 'item_tags', 'item_tag', tag, 20 FROM tag_pairs WHERE build = 'version' AND kind = 'item'
  UNION ALL SELECT 'participant_items', 'participantid', participantid, 92 FROM participant_item_rows
)
SELECT DISTINCT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, width
FROM checks WHERE length(value) > width
