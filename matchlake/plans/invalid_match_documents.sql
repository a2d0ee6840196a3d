WITH {{match_base}}
SELECT DISTINCT doc_seq, reason FROM classified WHERE reason IS NOT NULL
