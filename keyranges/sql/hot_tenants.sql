-- Tenants whose rows exceed max(1, keyed rows div 20), with their share.
WITH c AS (SELECT pk, count(*) AS n_rows FROM collection_docs WHERE pk IS NOT NULL GROUP BY pk),
n AS (SELECT sum(n_rows) AS n FROM c)
SELECT pk, CAST(n_rows AS BIGINT) AS n_rows, n_rows / n AS share
FROM c, n WHERE n_rows > greatest(1, n // 20) ORDER BY pk
