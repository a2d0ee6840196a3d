WITH {{match_base}}
SELECT * FROM participant_item_rows
