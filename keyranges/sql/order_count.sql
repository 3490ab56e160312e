-- Number of collection_docs rows with doc_type = 'order'.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM collection_docs WHERE doc_type = 'order'
