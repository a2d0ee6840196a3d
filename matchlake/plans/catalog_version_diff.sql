WITH builds AS (
  SELECT version, row_number() OVER (ORDER BY list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS BIGINT)) DESC, version DESC) AS r
  FROM (SELECT version FROM champion_catalog UNION SELECT version FROM item_catalog)
),
pick AS (SELECT max(version) FILTER (WHERE r = 2) AS old, max(version) FILTER (WHERE r = 1) AS new FROM builds),
ce AS (
  SELECT d.version, d.doc_seq, e.key AS map_key, TRY_CAST(json_extract_string(e.value, '$.key') AS INTEGER) AS id,
         json_extract_string(e.value, '$.name') AS name, json_extract_string(e.value, '$.title') AS title,
         NULL::INTEGER AS cost, NULL::INTEGER AS depth,
         CASE WHEN json_type(e.value, '$.tags') = 'ARRAY' THEN list_sort(list_distinct(json_extract_string(e.value, '$.tags[*]'))) END AS tags,
         'champion' AS kind
  FROM (SELECT DISTINCT doc_seq, version, body FROM champion_catalog) d, json_each(d.body, '$.data') e
),
ie AS (
  SELECT d.version, d.doc_seq, e.key AS map_key,
         CASE WHEN regexp_matches(e.key, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(e.key AS INTEGER) END AS id,
         json_extract_string(e.value, '$.name') AS name, NULL AS title,
         CASE WHEN json_type(e.value, '$.gold.total') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e.value, '$.gold.total') AS INTEGER) END AS cost,
         CASE WHEN json_type(e.value, '$.depth') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e.value, '$.depth') AS INTEGER) END AS depth,
         CASE WHEN json_type(e.value, '$.tags') = 'ARRAY' THEN list_sort(list_distinct(json_extract_string(e.value, '$.tags[*]'))) END AS tags,
         'item' AS kind
  FROM (SELECT DISTINCT doc_seq, version, body FROM item_catalog) d, json_each(d.body, '$.data') e
),
e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, version, id ORDER BY doc_seq DESC, map_key DESC) AS rn
    FROM (SELECT * FROM ce UNION ALL SELECT * FROM ie) WHERE id IS NOT NULL
  ) WHERE rn = 1
),
a AS (SELECT e.* FROM e, pick WHERE e.version = pick.old),
b AS (SELECT e.* FROM e, pick WHERE e.version = pick.new),
j AS (
  SELECT coalesce(a.kind, b.kind) AS kind, coalesce(a.id, b.id) AS id,
         CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
              WHEN a.name IS DISTINCT FROM b.name OR a.title IS DISTINCT FROM b.title OR a.cost IS DISTINCT FROM b.cost
                   OR a.depth IS DISTINCT FROM b.depth OR a.tags IS DISTINCT FROM b.tags THEN 'changed' END AS change,
         a.name AS old_name, b.name AS new_name
  FROM a FULL OUTER JOIN b ON a.kind = b.kind AND a.id = b.id
)
SELECT * FROM j WHERE change IS NOT NULL
