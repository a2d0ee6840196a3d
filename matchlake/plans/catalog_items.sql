WITH {{catalog_base}}
SELECT * FROM catalog_items
