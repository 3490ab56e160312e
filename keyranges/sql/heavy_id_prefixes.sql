-- Every prefix (of _id cut to 64 code points) holding more rows than
-- max(1, rows div 20), and whether some cut key equals it.
WITH
keys AS (SELECT substr(_id, 1, 64) AS k FROM collection_docs WHERE _id IS NOT NULL),
budget AS (SELECT greatest(1, count(*) // 20) AS t FROM keys),
key_counts AS (SELECT k, count(*) AS c FROM keys GROUP BY k),
prefix_counts AS (
  SELECT substr(k, 1, l) AS p, sum(c) AS pc FROM key_counts, generate_series(0, length(k)) AS g(l) GROUP BY 1)
SELECT p AS prefix, CAST(pc AS BIGINT) AS n_rows,
       EXISTS (SELECT 1 FROM key_counts kc WHERE kc.k = p) AS is_key
FROM prefix_counts, budget WHERE pc > t ORDER BY prefix
