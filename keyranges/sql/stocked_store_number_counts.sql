-- Rows of store_docs with qty > 0 per store number 1 to 5 by exact decimal text.
SELECT CAST(v - 1 AS INTEGER) AS bucket, CAST(v AS INTEGER) AS key_value,
       CAST(count(s.storeId) AS BIGINT) AS n_rows
FROM range(1, 6) AS t(v) LEFT JOIN store_docs s ON s.storeId = CAST(v AS VARCHAR) AND s.qty > 0
GROUP BY v ORDER BY bucket
