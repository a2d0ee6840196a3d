WITH {{match_base}}
SELECT * FROM match_rows
