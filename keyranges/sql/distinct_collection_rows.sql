-- Each distinct row of collection_docs once.
SELECT DISTINCT * FROM collection_docs
