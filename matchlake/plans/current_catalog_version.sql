WITH {{catalog_base}}
SELECT version, doc_seq FROM version_pick
