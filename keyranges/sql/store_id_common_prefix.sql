-- Longest prefix shared by every store_docs _id: the common prefix of the
-- least and greatest key.
WITH b AS (SELECT min(_id) AS a, max(_id) AS z FROM store_docs),
n AS (SELECT coalesce(max(l), 0) AS l FROM b, generate_series(0, least(length(a), length(z))) AS g(l)
      WHERE substr(a, 1, l) = substr(z, 1, l))
SELECT coalesce(substr(a, 1, l), '') AS prefix, CAST(CASE WHEN a IS NULL THEN 0 ELSE l END AS INTEGER) AS prefix_len
FROM b, n
