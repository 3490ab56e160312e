-- Rows, read tasks (1000 div 50) and row budget max(1, rows div tasks).
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(20 AS INTEGER) AS tasks,
       CAST(greatest(1, count(*) // 20) AS BIGINT) AS target_rows
FROM collection_docs
