WITH {{match_base}}
SELECT participantid,
       CASE WHEN duration > 0 THEN gold_earned / (duration / 60.0) END AS gold_per_min,
       CASE WHEN duration > 0 THEN damage_dealt_to_champions / (duration / 60.0) END AS damage_per_min
FROM fact_rows
