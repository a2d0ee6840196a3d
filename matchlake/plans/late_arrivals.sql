WITH {{match_base}},
l AS (
  SELECT CAST(epoch_ms(match_time) AS DATE) AS day,
         epoch_us(landed_at) / 1e6 - (match_time + duration * 1000.0) / 1000.0 AS lag
  FROM valid_docs
)
SELECT day, count(*) AS docs, count(*) FILTER (WHERE lag > 86400) AS late_docs, max(lag) AS max_lag_seconds
FROM l WHERE day IS NOT NULL GROUP BY day
