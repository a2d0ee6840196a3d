-- Relational restatement of the current catalogs for DuckDB, used to check the
-- Spark jobs. Queries include these definitions with {{catalog_base}}.
version_pick AS (
  SELECT json_extract_string(body, '$[0]') AS version, json_extract_string(body, '$[1]') AS previous, doc_seq
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array FROM version_lists)
  WHERE is_array AND json_array_length(body) > 0
  ORDER BY doc_seq DESC LIMIT 1
),
champ_entries AS (
  SELECT d.version, d.doc_seq, e.key AS map_key,
         TRY_CAST(json_extract_string(e.value, '$.key') AS INTEGER) AS id,
         json_extract_string(e.value, '$.name') AS name, json_extract_string(e.value, '$.title') AS title,
         e.value AS v
  FROM (SELECT DISTINCT doc_seq, version, body FROM champion_catalog) d, json_each(d.body, '$.data') e
),
item_entries AS (
  SELECT d.version, d.doc_seq, e.key AS map_key,
         CASE WHEN regexp_matches(e.key, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(e.key AS INTEGER) END AS id,
         json_extract_string(e.value, '$.name') AS name,
         CASE WHEN json_type(e.value, '$.gold.total') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(e.value, '$.gold.total') AS INTEGER) END AS cost,
         CASE WHEN json_type(e.value, '$.depth') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(e.value, '$.depth') AS INTEGER) END AS depth,
         e.value AS v
  FROM item_catalog d, json_each(d.body, '$.data') e
),
champ_build AS (
  SELECT * FROM (
    SELECT c.*, 'version' AS build,
           row_number() OVER (PARTITION BY c.id ORDER BY c.doc_seq DESC, c.map_key DESC) AS rn
    FROM champ_entries c JOIN version_pick p ON c.version = p.version WHERE c.id IS NOT NULL
    UNION ALL
    SELECT c.*, 'previous' AS build,
           row_number() OVER (PARTITION BY c.id ORDER BY c.doc_seq DESC, c.map_key DESC) AS rn
    FROM champ_entries c JOIN version_pick p ON c.version = p.previous WHERE c.id IS NOT NULL
  ) WHERE rn = 1
),
item_build AS (
  SELECT * FROM (
    SELECT c.*, 'version' AS build,
           row_number() OVER (PARTITION BY c.id ORDER BY c.doc_seq DESC, c.map_key DESC) AS rn
    FROM item_entries c JOIN version_pick p ON c.version = p.version WHERE c.id IS NOT NULL
    UNION ALL
    SELECT c.*, 'previous' AS build,
           row_number() OVER (PARTITION BY c.id ORDER BY c.doc_seq DESC, c.map_key DESC) AS rn
    FROM item_entries c JOIN version_pick p ON c.version = p.previous WHERE c.id IS NOT NULL
  ) WHERE rn = 1
),
catalog_champions AS (
  SELECT id AS championid, name AS champion_name, title AS champion_title FROM champ_build WHERE build = 'version'
),
catalog_items AS (
  SELECT id AS itemid, name AS item_name, cost AS gold_cost, depth AS item_depth FROM item_build WHERE build = 'version'
),
tag_pairs AS (
  SELECT build, 'champion' AS kind, id, json_extract_string(t, '$') AS tag
  FROM (SELECT build, id, unnest(json_extract(v, '$.tags[*]')) AS t FROM champ_build WHERE json_type(v, '$.tags') = 'ARRAY')
  UNION ALL
  SELECT build, 'item' AS kind, id, json_extract_string(t, '$') AS tag
  FROM (SELECT build, id, unnest(json_extract(v, '$.tags[*]')) AS t FROM item_build WHERE json_type(v, '$.tags') = 'ARRAY')
),
catalog_tags AS (
  SELECT kind, id, tag FROM tag_pairs WHERE build = 'previous'
  UNION ALL
  SELECT b.kind, b.id, b.tag FROM tag_pairs b
  WHERE b.build = 'version' AND NOT EXISTS (
    SELECT 1 FROM tag_pairs s WHERE s.build = 'previous' AND s.kind = b.kind AND s.id = b.id AND s.tag = b.tag)
),
queue_feed AS (
  SELECT unnest(json_extract(body, '$[*]')) AS q, generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM (SELECT body FROM queue_catalog ORDER BY doc_seq DESC LIMIT 1)
),
queue_rows AS (
  SELECT CASE WHEN qid = 710 THEN 700 ELSE qid END AS queueid, queue_name, queue_description,
         CASE WHEN qid = 710 THEN 1 ELSE 0 END AS priority, pos
  FROM (SELECT CASE WHEN json_type(q, '$.queueId') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract(q, '$.queueId') AS INTEGER) END AS qid,
               json_extract_string(q, '$.map') AS queue_name,
               json_extract_string(q, '$.description') AS queue_description, pos FROM queue_feed)
  UNION ALL
  SELECT 1750, 'Rings of Wrath', 'Arena', 2, 0
),
catalog_queues AS (
  SELECT queueid, queue_name, queue_description FROM (
    SELECT *, row_number() OVER (PARTITION BY queueid ORDER BY priority, pos) AS rn FROM queue_rows WHERE queueid IS NOT NULL
  ) WHERE rn = 1
)
