-- collection_docs rows with their tenant range (null when none) and the
-- partition that holds them: the range id, or 4 for rows in no range.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', 'tenant-0005'), (1, 'tenant-0005', 'tenant-0008'),
                                         (2, 'tenant-0008', 'tenant-1'), (3, 'tenant-1', NULL))
SELECT d._id, d._version, d.pk, CAST(r.range_id AS INTEGER) AS range_id,
       CAST(coalesce(r.range_id, 4) AS INTEGER) AS part_index
FROM collection_docs d LEFT JOIN ranges r ON d.pk >= r.lo AND (r.hi IS NULL OR d.pk < r.hi)
