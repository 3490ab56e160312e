-- Rows and distinct _id keys per head of two code points.
SELECT substr(_id, 1, 2) AS prefix, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT _id) AS BIGINT) AS n_keys
FROM collection_docs WHERE _id IS NOT NULL GROUP BY 1 ORDER BY prefix
