WITH {{match_base}}, {{catalog_base}}
SELECT o.participantid, o.item_slot, o.itemid, o.puuid, o.matchid, i.item_name, i.gold_cost, i.item_depth
FROM owned_items o LEFT JOIN catalog_items i USING (itemid)
