-- Contiguous _id ranges balancing UTF-8 body bytes: weights replace row
-- counts in the prefix counts, the leaves and the packing.
WITH RECURSIVE
keys AS (SELECT substr(_id, 1, 64) AS k, coalesce(strlen(body), 0) AS w
         FROM collection_docs WHERE _id IS NOT NULL),
budget AS (SELECT greatest(1, sum(w) // 20) AS t FROM keys),
key_counts AS (SELECT k, count(*) AS c, sum(w) AS w FROM keys GROUP BY k),
key_prefixes AS (SELECT k, c, w, substr(k, 1, l) AS p FROM key_counts, generate_series(0, length(k)) AS g(l)),
prefix_weights AS (SELECT p, sum(w) AS pw FROM key_prefixes GROUP BY p),
key_leaves AS (
  SELECT kp.k, kp.c, kp.w, coalesce(min(kp.p) FILTER (WHERE pw.pw <= b.t), kp.k) AS leaf
  FROM key_prefixes kp JOIN prefix_weights pw USING (p) CROSS JOIN budget b
  GROUP BY kp.k, kp.c, kp.w),
leaves AS (SELECT leaf, sum(c) AS c, sum(w) AS w, row_number() OVER (ORDER BY leaf) AS i
           FROM key_leaves GROUP BY leaf),
packed AS (
  SELECT i, w AS group_w, 0 AS group_id FROM leaves WHERE i = 1
  UNION ALL
  SELECT l.i,
         CASE WHEN p.group_w + l.w <= b.t OR l.w = 0 OR p.group_w = 0 THEN p.group_w + l.w ELSE l.w END,
         CASE WHEN p.group_w + l.w <= b.t OR l.w = 0 OR p.group_w = 0 THEN p.group_id ELSE p.group_id + 1 END
  FROM packed p JOIN leaves l ON l.i = p.i + 1 CROSS JOIN budget b),
grouped AS (
  SELECT group_id, min(l.leaf) AS first_leaf, sum(l.c) AS n_rows, sum(l.w) AS n_bytes
  FROM packed JOIN leaves l USING (i) GROUP BY group_id)
SELECT CAST(group_id AS INTEGER) AS range_id, CASE WHEN group_id = 0 THEN '' ELSE first_leaf END AS lo,
       lead(first_leaf) OVER (ORDER BY group_id) AS hi,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_bytes AS BIGINT) AS n_bytes
FROM grouped ORDER BY range_id
