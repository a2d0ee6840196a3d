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
, fq AS (
  SELECT CASE WHEN TRY_CAST(m.queueid AS INTEGER) = 710 THEN 700 ELSE TRY_CAST(m.queueid AS INTEGER) END AS v
  FROM participant_facts f LEFT JOIN match_rows m USING (matchid)
),
checks AS (
  SELECT 'match_participants.puuid' AS relationship, puuid AS v FROM participant_facts
    WHERE puuid NOT IN (SELECT puuid FROM stored_players WHERE puuid IS NOT NULL)
  UNION ALL SELECT 'match_participants.matchid', matchid FROM participant_facts
    WHERE matchid NOT IN (SELECT matchid FROM match_rows)
  UNION ALL SELECT 'match_participants.championid', CAST(championid AS VARCHAR) FROM participant_facts
    WHERE championid IS NOT NULL AND championid NOT IN (SELECT championid FROM catalog_champions)
  UNION ALL SELECT 'match_participants.queueid', CAST(v AS VARCHAR) FROM fq
    WHERE v IS NOT NULL AND v NOT IN (SELECT queueid FROM catalog_queues)
  UNION ALL SELECT 'participant_items.participantid', participantid FROM participant_item_rows
    WHERE participantid NOT IN (SELECT participantid FROM participant_facts)
  UNION ALL SELECT 'participant_items.itemid', CAST(itemid AS VARCHAR) FROM participant_item_rows
    WHERE itemid NOT IN (SELECT itemid FROM catalog_items)
  UNION ALL SELECT 'champion_tags.championid', CAST(id AS VARCHAR) FROM tag_pairs
    WHERE build = 'version' AND kind = 'champion' AND id NOT IN (SELECT championid FROM catalog_champions)
  UNION ALL SELECT 'item_tags.itemid', CAST(id AS VARCHAR) FROM tag_pairs
    WHERE build = 'version' AND kind = 'item' AND id NOT IN (SELECT itemid FROM catalog_items)
)
SELECT relationship, v AS child_value, count(*) AS occurrences FROM checks WHERE v IS NOT NULL GROUP BY 1, 2
