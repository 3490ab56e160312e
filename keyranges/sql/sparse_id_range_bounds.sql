-- Least and greatest _id inside each of four fixed non-overlapping ranges.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '0', '4'), (1, '4', '8'), (2, 'a', 'c'), (3, 'c', 'f'))
SELECT CAST(r.range_id AS INTEGER) AS range_id, min(d._id) AS min_key, max(d._id) AS max_key
FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
GROUP BY r.range_id ORDER BY range_id
