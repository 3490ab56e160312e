-- Every stored plan's distinct ranges recounted against their collection and
-- compared with the planned counts, plus a row for rows no range holds.
WITH plans AS (SELECT DISTINCT plan_id, collection, key_field, min_key, max_key, planned_count FROM range_plans),
meta AS (SELECT plan_id, any_value(collection) AS collection, any_value(key_field) AS key_field FROM range_plans GROUP BY plan_id),
ranges AS (
  SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY min_key, max_key NULLS LAST, planned_count) - 1 AS INTEGER) AS range_id,
         min_key AS lo, max_key AS hi, planned_count FROM plans),
data AS (
  SELECT 'collection_docs' AS collection, '_id' AS key_field, _id AS key_value FROM collection_docs
  UNION ALL SELECT 'collection_docs', 'pk', pk FROM collection_docs
  UNION ALL SELECT 'collection_docs', 'storeId', storeId FROM collection_docs
  UNION ALL SELECT 'store_docs', '_id', _id FROM store_docs
  UNION ALL SELECT 'store_docs', 'storeId', storeId FROM store_docs),
pairs AS (SELECT m.plan_id, d.key_value, row_number() OVER () AS row_no
          FROM meta m JOIN data d ON d.collection = m.collection AND d.key_field = m.key_field),
held AS (SELECT p.plan_id, p.row_no, r.range_id FROM pairs p
         JOIN ranges r ON r.plan_id = p.plan_id AND p.key_value >= r.lo AND (r.hi IS NULL OR p.key_value < r.hi)),
counted AS (SELECT r.plan_id, r.range_id, r.lo, r.hi, r.planned_count, count(h.row_no) AS actual
            FROM ranges r LEFT JOIN held h USING (plan_id, range_id) GROUP BY ALL),
missing AS (SELECT p.plan_id, count(*) AS n FROM pairs p
            WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.plan_id = p.plan_id AND h.row_no = p.row_no)
            GROUP BY p.plan_id)
SELECT plan_id, range_id, lo, hi, CAST(planned_count AS BIGINT) AS planned_rows, CAST(actual AS BIGINT) AS actual_rows,
       planned_count = actual AS ok FROM counted
UNION ALL
SELECT plan_id, -1, NULL, NULL, 0, CAST(n AS BIGINT), false FROM missing
ORDER BY plan_id, range_id
