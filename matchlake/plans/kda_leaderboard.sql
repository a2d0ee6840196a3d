WITH {{match_base}},
p AS (
  SELECT puuid, count(*) AS games,
         CAST(sum(kills) + sum(assists) AS DOUBLE) / greatest(sum(deaths), 1) AS kda
  FROM fact_rows GROUP BY puuid HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY kda DESC NULLS LAST, games DESC, puuid) AS INTEGER) AS rank, puuid, games, kda
FROM p ORDER BY rank LIMIT 100
