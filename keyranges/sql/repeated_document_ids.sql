-- _id values held by two or more rows: rows, distinct versions, exact
-- repeats (rows minus distinct rows) and the greatest version.
WITH distinct_rows AS (
  SELECT _id, _version, count(*) AS copies FROM collection_docs
  GROUP BY _id, pk, storeId, doc_type, _version, _ts, ingested_at, amount, tags, attrs, body)
SELECT _id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(DISTINCT _version) AS BIGINT) AS n_versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, CAST(max(_version) AS BIGINT) AS max_version
FROM distinct_rows GROUP BY _id HAVING sum(copies) >= 2 ORDER BY _id
