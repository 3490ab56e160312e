-- Longest _id prefix shared within each tenant (null pk is one group).
WITH b AS (SELECT pk, min(_id) AS a, max(_id) AS z FROM collection_docs GROUP BY pk),
n AS (SELECT pk, max(l) AS l FROM b, generate_series(0, least(length(a), length(z))) AS g(l)
      WHERE substr(a, 1, l) = substr(z, 1, l) GROUP BY pk)
SELECT b.pk, coalesce(substr(a, 1, n.l), '') AS prefix, CAST(coalesce(n.l, 0) AS INTEGER) AS prefix_len
FROM b LEFT JOIN n ON n.pk IS NOT DISTINCT FROM b.pk ORDER BY b.pk
