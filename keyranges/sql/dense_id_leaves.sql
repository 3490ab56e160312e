-- _id ranges split only where dense: each leaf is the shortest prefix of a
-- key holding at most 500 rows, or the whole (cut) key; no packing.
WITH
keys AS (SELECT substr(_id, 1, 64) AS k FROM collection_docs WHERE _id IS NOT NULL),
key_counts AS (SELECT k, count(*) AS c FROM keys GROUP BY k),
key_prefixes AS (SELECT k, c, substr(k, 1, l) AS p FROM key_counts, generate_series(0, length(k)) AS g(l)),
prefix_counts AS (SELECT p, sum(c) AS pc FROM key_prefixes GROUP BY p),
key_leaves AS (
  SELECT kp.k, kp.c, coalesce(min(kp.p) FILTER (WHERE pc.pc <= 500), kp.k) AS leaf
  FROM key_prefixes kp JOIN prefix_counts pc USING (p) GROUP BY kp.k, kp.c),
leaves AS (SELECT leaf, sum(c) AS c, row_number() OVER (ORDER BY leaf) - 1 AS i FROM key_leaves GROUP BY leaf)
SELECT CAST(i AS INTEGER) AS range_id, CASE WHEN i = 0 THEN '' ELSE leaf END AS lo,
       lead(leaf) OVER (ORDER BY i) AS hi, CAST(c AS BIGINT) AS n_rows
FROM leaves ORDER BY range_id
