-- Sixteen single-character _id ranges ('' and '1' to 'f' as lower bounds)
-- recounted and packed greedily into groups within max(1, rows div 20).
WITH RECURSIVE
bounds(i, lo) AS (VALUES (1, ''), (2, '1'), (3, '2'), (4, '3'), (5, '4'), (6, '5'), (7, '6'), (8, '7'),
                         (9, '8'), (10, '9'), (11, 'a'), (12, 'b'), (13, 'c'), (14, 'd'), (15, 'e'), (16, 'f')),
ranges AS (SELECT i, lo, lead(lo) OVER (ORDER BY i) AS hi FROM bounds),
budget AS (SELECT greatest(1, count(*) // 20) AS t FROM collection_docs),
counted AS (
  SELECT r.i, r.lo, count(d._id) AS c
  FROM ranges r LEFT JOIN collection_docs d ON d._id >= r.lo AND (r.hi IS NULL OR d._id < r.hi)
  GROUP BY r.i, r.lo),
packed AS (
  SELECT i, c AS group_sum, 0 AS group_id FROM counted WHERE i = 1
  UNION ALL
  SELECT l.i,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_sum + l.c ELSE l.c END,
         CASE WHEN p.group_sum + l.c <= b.t OR l.c = 0 OR p.group_sum = 0 THEN p.group_id ELSE p.group_id + 1 END
  FROM packed p JOIN counted l ON l.i = p.i + 1 CROSS JOIN budget b),
grouped AS (SELECT group_id, min(c.i) AS first_i, sum(c.c) AS n_rows FROM packed JOIN counted c USING (i) GROUP BY group_id)
SELECT CAST(g.group_id AS INTEGER) AS range_id, c.lo, lead(c.lo) OVER (ORDER BY g.group_id) AS hi,
       CAST(g.n_rows AS BIGINT) AS n_rows
FROM grouped g JOIN counted c ON c.i = g.first_i ORDER BY range_id
