WITH {{catalog_base}},
e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, version ORDER BY doc_seq DESC, map_key DESC) AS rn
    FROM item_entries WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id AS itemid, version, cost AS gold_cost,
       lag(cost) OVER (PARTITION BY id ORDER BY list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS BIGINT)), version) AS previous_cost
FROM e
