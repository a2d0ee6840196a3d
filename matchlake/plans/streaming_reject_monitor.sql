WITH {{match_base}},
r AS (SELECT DISTINCT doc_seq, body, reason, landed_at FROM classified WHERE reason IS NOT NULL)
SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS landing_hour, reason, count(*) AS rejected FROM r GROUP BY 1, 2
