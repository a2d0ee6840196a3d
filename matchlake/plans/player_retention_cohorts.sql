WITH {{match_base}},
pw AS (SELECT DISTINCT puuid, CAST(date_trunc('week', day) AS DATE) AS week FROM fact_rows WHERE day IS NOT NULL),
c AS (SELECT puuid, min(week) AS cohort_week FROM pw GROUP BY puuid),
a AS (
  SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, pw.week) / 7 AS INTEGER) AS weeks_after, count(*) AS active
  FROM pw JOIN c USING (puuid) GROUP BY 1, 2
),
sz AS (SELECT cohort_week, count(*) AS n FROM c GROUP BY 1)
SELECT a.cohort_week, a.weeks_after, a.active, CAST(a.active AS DOUBLE) / sz.n AS retention
FROM a JOIN sz USING (cohort_week)
