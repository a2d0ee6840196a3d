WITH {{match_base}}
SELECT * FROM participant_facts
