-- Relational restatement of the match tables for DuckDB, used to check the
-- Spark jobs. It shares no parsing code with them: JSON is read with DuckDB's
-- json functions, and a value of another JSON type than expected reads as null.
-- Queries include these definitions with {{match_base}} after WITH.
raw_docs AS (
  SELECT doc_seq, landed_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM match_docs
),
object_docs AS (
  SELECT doc_seq, landed_at, body, json_extract(body, '$.info') AS info
  FROM raw_docs WHERE is_object
),
typed_docs AS (
  SELECT doc_seq, landed_at, body, info,
         CASE WHEN json_type(info) = 'OBJECT' AND len(json_keys(info)) > 0 THEN true ELSE false END AS has_info,
         CASE WHEN json_type(info, '$.gameId') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(info, '$.gameId') AS BIGINT) END AS game_id,
         CASE WHEN json_type(info, '$.platformId') = 'VARCHAR' THEN json_extract_string(info, '$.platformId') END AS platform_id,
         CASE WHEN json_type(info, '$.gameCreation') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(info, '$.gameCreation') AS BIGINT) END AS match_time,
         CASE WHEN json_type(info, '$.gameDuration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(info, '$.gameDuration') AS DOUBLE) END AS duration,
         CASE WHEN json_type(info, '$.queueId') IN ('BIGINT', 'UBIGINT')
              THEN CAST(TRY_CAST(json_extract(info, '$.queueId') AS BIGINT) AS VARCHAR) END AS queueid,
         CASE WHEN json_type(info, '$.gameVersion') = 'VARCHAR' THEN json_extract_string(info, '$.gameVersion') END AS gameversion,
         CASE WHEN json_type(info, '$.gameMode') = 'VARCHAR' THEN json_extract_string(info, '$.gameMode') END AS game_mode,
         CASE WHEN json_type(info, '$.participants') = 'ARRAY'
              THEN json_extract(info, '$.participants[*]') END AS plist
  FROM object_docs
),
classified AS (
  SELECT doc_seq, landed_at, body, NULL AS game_id, NULL AS platform_id, NULL::BIGINT AS match_time,
         NULL::DOUBLE AS duration, NULL AS queueid, NULL AS gameversion, NULL AS game_mode,
         NULL::JSON[] AS plist, 'unparsable' AS reason
  FROM raw_docs WHERE NOT is_object
  UNION ALL
  SELECT doc_seq, landed_at, body, game_id, platform_id, match_time, duration, queueid, gameversion,
         game_mode, plist,
         CASE WHEN NOT has_info THEN 'no_info'
              WHEN game_id IS NULL THEN 'no_game_id'
              WHEN platform_id IS NULL THEN 'no_platform_id'
              WHEN coalesce(list_bool_or(list_transform(plist, lambda p: coalesce(json_type(p, '$.puuid'), 'NULL') <> 'VARCHAR')), false)
                THEN 'no_puuid'
         END AS reason
  FROM typed_docs
),
valid_docs AS (
  SELECT doc_seq, landed_at, body, platform_id || '_' || CAST(game_id AS VARCHAR) AS matchid,
         match_time, duration, queueid, gameversion, game_mode, plist
  FROM classified WHERE reason IS NULL
),
winning_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matchid ORDER BY doc_seq DESC) AS rn FROM valid_docs
  ) WHERE rn = 1
),
match_rows AS (
  SELECT matchid, match_time, duration, queueid, gameversion FROM winning_docs
),
doc_participants AS (
  SELECT matchid, doc_seq, match_time, duration, queueid, gameversion,
         coalesce(game_mode = 'STRAWBERRY', false) AS masked,
         unnest(plist) AS p, generate_subscripts(plist, 1) AS pos
  FROM winning_docs
),
kept_participants AS (
  SELECT * FROM (
    SELECT *, CASE WHEN json_type(p, '$.puuid') = 'VARCHAR' THEN json_extract_string(p, '$.puuid') END AS puuid,
           row_number() OVER (PARTITION BY matchid, CASE WHEN json_type(p, '$.puuid') = 'VARCHAR' THEN json_extract_string(p, '$.puuid') END ORDER BY pos DESC) AS rn
    FROM doc_participants
  ) WHERE rn = 1
),
fact_rows AS (
  SELECT puuid || matchid AS participantid, puuid, matchid,
         CASE WHEN NOT masked AND json_type(p, '$.championId') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.championId') AS INTEGER) END AS championid,
         NULL::INTEGER AS queueid,
         CASE WHEN NOT masked THEN CASE WHEN json_type(p, '$.teamPosition') = 'VARCHAR' THEN json_extract_string(p, '$.teamPosition') END END AS participant_role,
         CASE WHEN NOT masked AND json_type(p, '$.goldEarned') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.goldEarned') AS INTEGER) END AS gold_earned,
         CASE WHEN NOT masked AND json_type(p, '$.totalDamageDealtToChampions') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.totalDamageDealtToChampions') AS INTEGER) END AS damage_dealt_to_champions,
         CASE WHEN NOT masked AND json_type(p, '$.totalHeal') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.totalHeal') AS INTEGER) END AS total_healing,
         CASE WHEN NOT masked AND json_type(p, '$.kills') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.kills') AS INTEGER) END AS kills,
         CASE WHEN NOT masked AND json_type(p, '$.deaths') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.deaths') AS INTEGER) END AS deaths,
         CASE WHEN NOT masked AND json_type(p, '$.assists') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.assists') AS INTEGER) END AS assists,
         CASE WHEN NOT masked AND json_type(p, '$.visionScore') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.visionScore') AS INTEGER) END AS vision_score,
         coalesce(json_type(p, '$.win') = 'BOOLEAN' AND CAST(json_extract(p, '$.win') AS BOOLEAN), false) AS win,
         match_time, duration, queueid AS match_queueid, gameversion, masked,
         CAST(epoch_ms(match_time) AS DATE) AS day,
         p
  FROM kept_participants
),
participant_facts AS (
  SELECT participantid, puuid, matchid, championid, queueid, participant_role, gold_earned,
         damage_dealt_to_champions, total_healing, kills, deaths, assists, vision_score, win
  FROM fact_rows
),
item_slots AS (
  SELECT participantid, puuid, matchid, win, slot AS item_slot,
         CASE WHEN json_type(p, '$.item' || slot) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p, '$.item' || slot) AS INTEGER) END AS itemid
  FROM fact_rows, range(0, 7) AS r(slot)
  WHERE NOT masked
),
owned_items AS (
  SELECT participantid, itemid, CAST(item_slot AS INTEGER) AS item_slot, puuid, matchid, win
  FROM item_slots WHERE itemid IS NOT NULL AND itemid <> 0
),
participant_item_rows AS (
  SELECT participantid, itemid, item_slot FROM owned_items
)
