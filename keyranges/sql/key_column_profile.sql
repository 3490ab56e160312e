-- Per candidate key column: rows, nulls, empties, distinct values, bounds,
-- common prefix of the bounds and the longest length.
WITH long AS (
  SELECT 'id' AS o, '_id' AS column_name, _id AS v FROM collection_docs
  UNION ALL SELECT 'pk', 'pk', pk FROM collection_docs
  UNION ALL SELECT 'storeId', 'storeId', storeId FROM collection_docs
  UNION ALL SELECT 'doc_type', 'doc_type', doc_type FROM collection_docs),
stats AS (
  SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
         count(*) FILTER (WHERE v = '') AS n_empty, count(DISTINCT v) AS n_distinct,
         min(v) AS a, max(v) AS z, max(length(v)) AS max_len
  FROM long GROUP BY column_name),
pre AS (
  SELECT column_name, max(l) AS l FROM stats, generate_series(0, least(length(a), length(z))) AS g(l)
  WHERE substr(a, 1, l) = substr(z, 1, l) GROUP BY column_name)
SELECT s.column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_empty AS BIGINT) AS n_empty, CAST(n_distinct AS BIGINT) AS n_distinct,
       a AS min_key, z AS max_key, coalesce(substr(a, 1, p.l), '') AS prefix,
       CAST(coalesce(p.l, 0) AS INTEGER) AS prefix_len, CAST(max_len AS INTEGER) AS max_len
FROM stats s LEFT JOIN pre p USING (column_name) ORDER BY s.column_name
