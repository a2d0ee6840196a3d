WITH {{match_base}}
SELECT CASE WHEN gameversion IS NOT NULL THEN array_to_string(string_split(gameversion, '.')[1:2], '.') END AS patch,
       queueid, count(*) AS matches, avg(duration) AS avg_duration, min(duration) AS min_duration,
       max(duration) AS max_duration
FROM match_rows GROUP BY 1, 2
