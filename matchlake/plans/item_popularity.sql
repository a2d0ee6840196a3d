WITH {{match_base}}, {{catalog_base}},
h AS (SELECT itemid, participantid, count(*) AS n, max(CAST(win AS INTEGER)) AS won FROM owned_items GROUP BY 1, 2),
a AS (SELECT itemid, count(*) AS participants, sum(n) AS slots, sum(won) AS wins FROM h GROUP BY 1)
SELECT a.itemid, i.item_name, a.participants, CAST(a.slots AS BIGINT) AS slots,
       CAST(a.wins AS DOUBLE) / a.participants AS win_rate
FROM a LEFT JOIN catalog_items i USING (itemid)
