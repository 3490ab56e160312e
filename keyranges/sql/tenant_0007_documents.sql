-- collection_docs rows of tenant 'tenant-0007' exactly.
SELECT * FROM collection_docs WHERE pk = 'tenant-0007'
