WITH {{catalog_base}},
older_feed AS (
  SELECT unnest(json_extract(body, '$[*]')) AS q
  FROM (SELECT body FROM queue_catalog ORDER BY doc_seq DESC LIMIT 1 OFFSET 1)
),
older_ids AS (
  SELECT DISTINCT CASE WHEN qid = 710 THEN 700 ELSE qid END AS queueid FROM (
    SELECT CASE WHEN json_type(q, '$.queueId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(q, '$.queueId') AS INTEGER) END AS qid FROM older_feed)
  WHERE qid IS NOT NULL
  UNION SELECT 1750
)
SELECT 'champions' AS table_name, count(DISTINCT id) AS row_count FROM champ_build
UNION ALL SELECT 'champion_tags', count(*) FROM catalog_tags WHERE kind = 'champion'
UNION ALL SELECT 'items', count(DISTINCT id) FROM item_build
UNION ALL SELECT 'item_tags', count(*) FROM catalog_tags WHERE kind = 'item'
UNION ALL SELECT 'queue_ids', count(*) FROM (SELECT queueid FROM older_ids UNION SELECT queueid FROM catalog_queues)
