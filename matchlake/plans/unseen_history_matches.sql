WITH {{match_base}},
p AS (SELECT puuid, matchid, min(listed_at) AS first_listed_at FROM match_history GROUP BY 1, 2)
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM participant_facts f WHERE f.puuid = p.puuid AND f.matchid = p.matchid)
