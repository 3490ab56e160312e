-- Per tenant range: all rows, and the least ingested_at by which the range
-- holds more than 500 rows (null when it never does).
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', 'tenant-0007'), (1, 'tenant-0007', 'tenant-0008'), (2, 'tenant-0008', NULL)),
per_t AS (
  SELECT r.range_id, d.ingested_at AS t, count(*) AS c
  FROM ranges r JOIN collection_docs d ON d.pk >= r.lo AND (r.hi IS NULL OR d.pk < r.hi) GROUP BY ALL),
running AS (SELECT range_id, t, sum(c) OVER (PARTITION BY range_id ORDER BY t) AS n FROM per_t)
SELECT CAST(r.range_id AS INTEGER) AS range_id, r.lo, r.hi,
       CAST(coalesce((SELECT max(n) FROM running x WHERE x.range_id = r.range_id), 0) AS BIGINT) AS n_rows,
       (SELECT min(t) FROM running x WHERE x.range_id = r.range_id AND n > 500) AS crossed_at
FROM ranges r ORDER BY range_id
