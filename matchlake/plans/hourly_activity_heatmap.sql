WITH {{match_base}}
SELECT CAST(isodow(epoch_ms(match_time)) AS INTEGER) AS weekday, CAST(hour(epoch_ms(match_time)) AS INTEGER) AS hour,
       count(*) AS matches
FROM match_rows WHERE match_time IS NOT NULL GROUP BY 1, 2
