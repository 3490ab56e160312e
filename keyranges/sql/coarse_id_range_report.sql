-- The contiguous four-range _id plan with row counts and the grand total.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', '2'), (1, '2', '5'), (2, '5', 'a'), (3, 'a', NULL)),
counted AS (
  SELECT r.range_id, r.lo, r.hi, count(d._id) AS n_rows
  FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
  GROUP BY r.range_id, r.lo, r.hi)
SELECT CAST(range_id AS INTEGER) AS range_id, lo, hi, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(sum(n_rows) OVER () AS BIGINT) AS total_rows
FROM counted ORDER BY lo
