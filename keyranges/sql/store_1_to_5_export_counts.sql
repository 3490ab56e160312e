-- Rows written per store number 1 to 5 by the export.
SELECT CAST(v - 1 AS INTEGER) AS bucket, CAST(v AS INTEGER) AS key_value, CAST(count(s.storeId) AS BIGINT) AS rows_written
FROM range(1, 6) AS t(v) LEFT JOIN store_docs s ON s.storeId = CAST(v AS VARCHAR)
GROUP BY v ORDER BY bucket
