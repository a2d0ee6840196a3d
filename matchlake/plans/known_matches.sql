WITH {{match_base}}
SELECT DISTINCT puuid, matchid FROM participant_facts
