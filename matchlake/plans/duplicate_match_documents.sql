WITH {{match_base}}
SELECT matchid, count(*) AS copies, count(DISTINCT body) AS distinct_bodies, min(doc_seq) AS first_seq,
       max(doc_seq) AS last_seq
FROM valid_docs GROUP BY matchid HAVING count(*) >= 2
