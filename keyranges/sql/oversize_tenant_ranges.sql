-- Tenant ranges holding more rows than max(1, keyed rows div 20).
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', 'tenant-0007'), (1, 'tenant-0007', 'tenant-0008'), (2, 'tenant-0008', NULL)),
budget AS (SELECT greatest(1, count(pk) // 20) AS t FROM collection_docs),
stats AS (
  SELECT r.range_id, count(*) AS n_rows, min(d.pk) AS min_key, max(d.pk) AS max_key
  FROM ranges r JOIN collection_docs d ON d.pk >= r.lo AND (r.hi IS NULL OR d.pk < r.hi)
  GROUP BY r.range_id)
SELECT CAST(range_id AS INTEGER) AS range_id, CAST(n_rows AS BIGINT) AS n_rows, min_key, max_key,
       min_key = max_key AS single_key
FROM stats, budget WHERE n_rows > t ORDER BY range_id
