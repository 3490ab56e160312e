-- Store numbers 1 to 400 packed in order into groups within
-- max(1, counted rows div 20); a number joins the open group when it fits or
-- when it or the group is empty.
WITH RECURSIVE
counts AS (
  SELECT v, count(s.storeId) AS c
  FROM range(1, 401) AS t(v) LEFT JOIN store_docs s ON s.storeId = CAST(v AS VARCHAR) GROUP BY v),
budget AS (SELECT greatest(1, sum(c) // 20) AS t FROM counts),
packed AS (
  SELECT v, c AS group_sum, 0 AS group_id FROM counts WHERE v = 1
  UNION ALL
  SELECT n.v,
         CASE WHEN p.group_sum + n.c <= b.t OR n.c = 0 OR p.group_sum = 0 THEN p.group_sum + n.c ELSE n.c END,
         CASE WHEN p.group_sum + n.c <= b.t OR n.c = 0 OR p.group_sum = 0 THEN p.group_id ELSE p.group_id + 1 END
  FROM packed p JOIN counts n ON n.v = p.v + 1 CROSS JOIN budget b)
SELECT CAST(group_id AS INTEGER) AS group_id, CAST(min(p.v) AS INTEGER) AS lowest,
       CAST(max(p.v) AS INTEGER) AS highest, CAST(sum(c.c) AS BIGINT) AS n_rows
FROM packed p JOIN counts c USING (v) GROUP BY group_id ORDER BY group_id
