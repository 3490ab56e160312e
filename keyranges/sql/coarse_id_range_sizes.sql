-- Rows, body bytes, null bodies and _ts span of each coarse _id range.
WITH ranges(range_id, lo, hi) AS (VALUES (0, '', '2'), (1, '2', '5'), (2, '5', 'a'), (3, 'a', NULL))
SELECT CAST(r.range_id AS INTEGER) AS range_id, r.lo, r.hi,
       CAST(count(d._id) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(coalesce(strlen(d.body), 0)), 0) AS BIGINT) AS body_bytes,
       CAST(count(d._id) FILTER (WHERE d.body IS NULL) AS BIGINT) AS null_bodies,
       min(d._ts) AS min_ts, max(d._ts) AS max_ts
FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
GROUP BY r.range_id, r.lo, r.hi ORDER BY range_id
