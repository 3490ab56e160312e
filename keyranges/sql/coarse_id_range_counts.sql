-- Rows of collection_docs in each range of a contiguous four-range _id plan.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', '2'), (1, '2', '5'), (2, '5', 'a'), (3, 'a', NULL))
SELECT CAST(r.range_id AS INTEGER) AS range_id, r.lo, r.hi, CAST(count(d._id) AS BIGINT) AS n_rows
FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
GROUP BY r.range_id, r.lo, r.hi ORDER BY range_id
