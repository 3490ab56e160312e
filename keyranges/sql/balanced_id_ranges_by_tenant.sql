-- Balanced contiguous _id ranges planned separately within each tenant (null
-- pk is one group), each tenant with budget max(1, its rows div 20).
WITH RECURSIVE
keys AS (SELECT pk AS g, substr(_id, 1, 64) AS k FROM collection_docs WHERE _id IS NOT NULL),
budget AS (SELECT g, greatest(1, count(*) // 20) AS t FROM keys GROUP BY g),
key_counts AS (SELECT g, k, count(*) AS c FROM keys GROUP BY g, k),
key_prefixes AS (SELECT g, k, c, substr(k, 1, l) AS p FROM key_counts, generate_series(0, length(k)) AS s(l)),
prefix_counts AS (SELECT g, p, sum(c) AS pc FROM key_prefixes GROUP BY g, p),
key_leaves AS (
  SELECT kp.g, kp.k, kp.c, coalesce(min(kp.p) FILTER (WHERE pc.pc <= b.t), kp.k) AS leaf
  FROM key_prefixes kp
  JOIN prefix_counts pc ON pc.g IS NOT DISTINCT FROM kp.g AND pc.p = kp.p
  JOIN budget b ON b.g IS NOT DISTINCT FROM kp.g
  GROUP BY kp.g, kp.k, kp.c),
leaves AS (SELECT g, leaf, sum(c) AS c, row_number() OVER (PARTITION BY g ORDER BY leaf) AS i
           FROM key_leaves GROUP BY g, leaf),
packed AS (
  SELECT g, i, c AS group_sum, 0 AS group_id FROM leaves WHERE i = 1
  UNION ALL
  SELECT l.g, l.i,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_sum + l.c ELSE l.c END,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_id ELSE p.group_id + 1 END
  FROM packed p
  JOIN leaves l ON l.g IS NOT DISTINCT FROM p.g AND l.i = p.i + 1
  JOIN budget b ON b.g IS NOT DISTINCT FROM p.g),
grouped AS (
  SELECT p.g, p.group_id, min(l.leaf) AS first_leaf, sum(l.c) AS n_rows
  FROM packed p JOIN leaves l ON l.g IS NOT DISTINCT FROM p.g AND l.i = p.i
  GROUP BY p.g, p.group_id)
SELECT g AS pk, CAST(group_id AS INTEGER) AS range_id,
       CASE WHEN group_id = 0 THEN '' ELSE first_leaf END AS lo,
       lead(first_leaf) OVER (PARTITION BY g ORDER BY group_id) AS hi,
       CAST(n_rows AS BIGINT) AS n_rows
FROM grouped ORDER BY pk, range_id
