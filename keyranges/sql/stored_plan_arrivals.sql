-- Rows per stored range that arrived before and after the plan was made.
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
counted AS (
  SELECT h.plan_id, h.range_id, count(*) FILTER (WHERE p.ingested_at <= p.created_at) AS b,
         count(*) FILTER (WHERE p.ingested_at > p.created_at) AS a
  FROM held h JOIN pairs p USING (plan_id, row_no) GROUP BY ALL)
SELECT r.plan_id, r.range_id, r.lo, r.hi, CAST(coalesce(c.b, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(c.a, 0) AS BIGINT) AS rows_after
FROM ranges r LEFT JOIN counted c USING (plan_id, range_id) ORDER BY plan_id, range_id
