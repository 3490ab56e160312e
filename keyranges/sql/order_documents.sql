-- Every collection_docs row whose doc_type is exactly 'order'.
SELECT * FROM collection_docs WHERE doc_type = 'order'
