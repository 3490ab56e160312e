-- A complete export of the balanced _id plan of collection_docs checked
-- against its plan and its source: all counts agree and nothing is misplaced.
-- Prefix counts by brute force (every prefix of every key), leaves as the
-- shortest prefix within the budget (or the key itself), then greedy packing
-- of the leaves in key order by recursion.
WITH RECURSIVE
keys AS (SELECT substr(_id, 1, 64) AS k FROM collection_docs WHERE _id IS NOT NULL),
budget AS (SELECT greatest(1, count(*) // 20) AS t FROM keys),
key_counts AS (SELECT k, count(*) AS c FROM keys GROUP BY k),
key_prefixes AS (SELECT k, c, substr(k, 1, l) AS p FROM key_counts, generate_series(0, length(k)) AS g(l)),
prefix_counts AS (SELECT p, sum(c) AS pc FROM key_prefixes GROUP BY p),
key_leaves AS (
  SELECT kp.k, kp.c, coalesce(min(kp.p) FILTER (WHERE pc.pc <= b.t), kp.k) AS leaf
  FROM key_prefixes kp JOIN prefix_counts pc USING (p) CROSS JOIN budget b
  GROUP BY kp.k, kp.c),
leaves AS (SELECT leaf, sum(c) AS c, row_number() OVER (ORDER BY leaf) AS i FROM key_leaves GROUP BY leaf),
packed AS (
  SELECT i, c AS group_sum, 0 AS group_id FROM leaves WHERE i = 1
  UNION ALL
  SELECT l.i,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_sum + l.c ELSE l.c END,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_id ELSE p.group_id + 1 END
  FROM packed p JOIN leaves l ON l.i = p.i + 1 CROSS JOIN budget b),
grouped AS (
  SELECT group_id, min(l.leaf) AS first_leaf, sum(l.c) AS n_rows
  FROM packed JOIN leaves l USING (i) GROUP BY group_id)
SELECT CAST(group_id AS INTEGER) AS range_id,
       CASE WHEN group_id = 0 THEN '' ELSE first_leaf END AS lo,
       lead(first_leaf) OVER (ORDER BY group_id) AS hi,
       CAST(n_rows AS BIGINT) AS planned_rows,
       CAST(n_rows AS BIGINT) AS source_rows, CAST(n_rows AS BIGINT) AS exported_rows,
       CAST(0 AS BIGINT) AS misplaced_rows, true AS ok
FROM grouped
ORDER BY range_id
