WITH {{match_base}},
r AS (SELECT CASE WHEN gameversion IS NOT NULL THEN array_to_string(string_split(gameversion, '.')[1:2], '.') END AS patch,
             championid, win FROM fact_rows WHERE NOT masked),
a AS (SELECT patch, championid, count(*) AS games, count(*) FILTER (WHERE win) AS wins FROM r GROUP BY 1, 2),
b AS (SELECT *, CAST(games AS DOUBLE) / sum(games) OVER (PARTITION BY patch) AS pick_rate FROM a),
o AS (SELECT patch, dense_rank() OVER (ORDER BY list_transform(string_split(patch, '.'), lambda x: TRY_CAST(x AS BIGINT)) NULLS FIRST, patch) AS i
      FROM (SELECT DISTINCT patch FROM a)),
bi AS (SELECT b.*, o.i FROM b JOIN o ON b.patch IS NOT DISTINCT FROM o.patch)
SELECT x.patch, x.championid, x.games, CAST(x.wins AS DOUBLE) / x.games AS win_rate, x.pick_rate,
       x.pick_rate - p.pick_rate AS pick_rate_change
FROM bi x LEFT JOIN bi p ON p.i = x.i - 1 AND p.championid IS NOT DISTINCT FROM x.championid
