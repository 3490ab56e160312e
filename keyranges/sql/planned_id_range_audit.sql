-- Recount of three overlapping planned _id ranges against their planned
-- counts, plus a row for the rows no range holds.
WITH ranges(range_id, lo, hi, planned_rows) AS (VALUES (0, '0', '8', 10000), (1, '4', 'c', 5000), (2, 'x', NULL, 0)),
counted AS (
  SELECT r.range_id, r.lo, r.hi, r.planned_rows, count(d._id) AS actual_rows
  FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
  GROUP BY ALL),
missing AS (
  SELECT count(*) AS n FROM collection_docs d
  WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)))
SELECT CAST(range_id AS INTEGER) AS range_id, lo, hi, CAST(planned_rows AS BIGINT) AS planned_rows,
       CAST(actual_rows AS BIGINT) AS actual_rows, planned_rows = actual_rows AS ok
FROM counted
UNION ALL
SELECT -1, NULL, NULL, 0, CAST(n AS BIGINT), false FROM missing WHERE n > 0
ORDER BY range_id
