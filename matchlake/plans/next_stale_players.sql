SELECT CAST(row_number() OVER (ORDER BY last_date_processed NULLS FIRST, puuid) AS INTEGER) AS position, puuid, last_date_processed
FROM player_state
WHERE last_date_processed IS NULL OR datediff('day', last_date_processed, DATE '2026-07-01') > 10
ORDER BY last_date_processed NULLS FIRST, puuid LIMIT 1
