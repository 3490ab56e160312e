-- Per stored plan: range count, largest, smallest and mean range, imbalance,
-- ranges over max(1, keyed rows div 20) and rows held by no range.
WITH plans AS (SELECT DISTINCT plan_id, collection, key_field, min_key, max_key FROM range_plans),
meta AS (SELECT plan_id, any_value(collection) AS collection, any_value(key_field) AS key_field,
                max(created_at) AS created_at FROM range_plans GROUP BY plan_id),
ranges AS (
  SELECT p.plan_id, m.collection, m.key_field, m.created_at,
         CAST(row_number() OVER (PARTITION BY p.plan_id ORDER BY min_key, max_key NULLS LAST) - 1 AS INTEGER) AS range_id,
         min_key AS lo, max_key AS hi
  FROM plans p JOIN meta m USING (plan_id)),
data AS (
  SELECT 'collection_docs' AS collection, '_id' AS key_field, _id, _id AS key_value, ingested_at FROM collection_docs
  UNION ALL SELECT 'collection_docs', 'pk', _id, pk, ingested_at FROM collection_docs
  UNION ALL SELECT 'collection_docs', 'storeId', _id, storeId, ingested_at FROM collection_docs
  UNION ALL SELECT 'store_docs', '_id', _id, _id, ingested_at FROM store_docs
  UNION ALL SELECT 'store_docs', 'storeId', _id, storeId, ingested_at FROM store_docs),
pairs AS (
  SELECT m.plan_id, m.created_at, d.*, row_number() OVER () AS row_no
  FROM meta m JOIN data d ON d.collection = m.collection AND d.key_field = m.key_field),
held AS (
  SELECT p.plan_id, p.row_no, r.range_id
  FROM pairs p JOIN ranges r ON r.plan_id = p.plan_id AND p.key_value >= r.lo AND (r.hi IS NULL OR p.key_value < r.hi)),
holders AS (SELECT plan_id, row_no, count(*) AS n FROM held GROUP BY ALL),
per_range AS (
  SELECT r.plan_id, r.range_id, count(h.row_no) AS n
  FROM ranges r LEFT JOIN held h USING (plan_id, range_id) GROUP BY ALL),
keyed AS (SELECT plan_id, count(*) FILTER (WHERE key_value IS NOT NULL) AS n FROM pairs GROUP BY plan_id),
missing AS (SELECT p.plan_id, count(*) AS n FROM pairs p LEFT JOIN holders h USING (plan_id, row_no)
            WHERE h.n IS NULL GROUP BY p.plan_id)
SELECT pr.plan_id, CAST(count(*) AS INTEGER) AS n_ranges, CAST(max(pr.n) AS BIGINT) AS max_rows,
       CAST(min(pr.n) AS BIGINT) AS min_rows, CAST(avg(pr.n) AS DOUBLE) AS mean_rows,
       CASE WHEN avg(pr.n) <> 0 THEN max(pr.n) / avg(pr.n) END AS max_over_mean,
       CAST(count(*) FILTER (WHERE pr.n > greatest(1, coalesce(k.n, 0) // 20)) AS INTEGER) AS over_budget,
       CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS unassigned_rows
FROM per_range pr LEFT JOIN keyed k USING (plan_id) LEFT JOIN missing m USING (plan_id)
GROUP BY pr.plan_id ORDER BY pr.plan_id
