WITH {{match_base}}, {{catalog_base}},
m AS (SELECT CAST(epoch_ms(match_time) AS DATE) AS day, queueid, count(*) AS matches
      FROM match_rows WHERE match_time IS NOT NULL GROUP BY 1, 2),
p AS (SELECT day, match_queueid AS queueid, count(DISTINCT puuid) AS players
      FROM fact_rows WHERE match_time IS NOT NULL GROUP BY 1, 2)
SELECT m.day, m.queueid, q.queue_name, m.matches, coalesce(p.players, 0) AS players
FROM m LEFT JOIN p ON p.day = m.day AND p.queueid IS NOT DISTINCT FROM m.queueid
LEFT JOIN catalog_queues q
  ON q.queueid = CASE WHEN TRY_CAST(m.queueid AS INTEGER) = 710 THEN 700 ELSE TRY_CAST(m.queueid AS INTEGER) END
