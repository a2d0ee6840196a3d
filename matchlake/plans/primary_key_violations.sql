WITH {{match_base}}, {{catalog_base}},
occ AS (SELECT json_extract_string(p, '$.puuid') AS puuid, matchid FROM (SELECT matchid, unnest(plist) AS p FROM valid_docs)),
raw_champs AS (
  SELECT TRY_CAST(json_extract_string(e.value, '$.key') AS INTEGER) AS id
  FROM champion_catalog d JOIN version_pick v ON d.version = v.version, json_each(d.body, '$.data') e
),
raw_items AS (
  SELECT CASE WHEN regexp_matches(e.key, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(e.key AS INTEGER) END AS id
  FROM item_catalog d JOIN version_pick v ON d.version = v.version, json_each(d.body, '$.data') e
),
k AS (
  SELECT 'players' AS table_name, puuid AS key_value FROM player_state
  UNION ALL SELECT 'players', puuid FROM occ
  UNION ALL SELECT 'matches', matchid FROM valid_docs
  UNION ALL SELECT 'match_participants', puuid || matchid FROM occ
  UNION ALL SELECT 'champions', CAST(id AS VARCHAR) FROM raw_champs WHERE id IS NOT NULL
  UNION ALL SELECT 'items', CAST(id AS VARCHAR) FROM raw_items WHERE id IS NOT NULL
  UNION ALL SELECT 'queue_ids', CAST(queueid AS VARCHAR) FROM queue_rows
)
SELECT table_name, key_value, count(*) AS occurrences FROM k GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1
