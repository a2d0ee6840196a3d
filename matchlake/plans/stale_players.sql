SELECT puuid, last_date_processed FROM player_state
WHERE last_date_processed IS NULL OR datediff('day', last_date_processed, DATE '2026-07-01') > 10
