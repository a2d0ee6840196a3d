WITH {{match_base}},
n AS (SELECT count(*) AS n FROM fact_rows WHERE NOT masked),
s AS (SELECT item_slot, count(*) AS filled FROM participant_item_rows GROUP BY 1)
SELECT CAST(r.slot AS INTEGER) AS item_slot, coalesce(s.filled, 0) AS filled,
       CAST(coalesce(s.filled, 0) AS DOUBLE) / nullif(n.n, 0) AS fill_rate
FROM range(0, 7) AS r(slot) CROSS JOIN n LEFT JOIN s ON s.item_slot = r.slot
