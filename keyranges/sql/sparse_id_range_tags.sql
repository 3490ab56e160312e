-- Every collection_docs row with the id of the fixed _id range holding it.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '0', '4'), (1, '4', '8'), (2, 'a', 'c'), (3, 'c', 'f'))
SELECT d._id, d._version, CAST(r.range_id AS INTEGER) AS range_id
FROM collection_docs d LEFT JOIN ranges r ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
