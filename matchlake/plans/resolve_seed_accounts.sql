WITH s AS (SELECT DISTINCT gamename, replace(tagline, '#', '') AS tagline FROM seed_accounts),
a AS (SELECT DISTINCT gamename, tagline, puuid FROM accounts)
SELECT s.gamename, s.tagline, a.puuid FROM s LEFT JOIN a ON a.gamename = s.gamename AND a.tagline = s.tagline
