-- One level of splitting: ranges bounded by the distinct heads (common prefix
-- plus one code point) of the _id keys.
WITH b AS (SELECT min(_id) AS a, max(_id) AS z FROM collection_docs),
n AS (SELECT max(l) AS l FROM b, generate_series(0, least(length(a), length(z))) AS g(l)
      WHERE substr(a, 1, l) = substr(z, 1, l)),
heads AS (SELECT substr(_id, 1, n.l + 1) AS head, count(*) AS c FROM collection_docs, n
          WHERE _id IS NOT NULL GROUP BY 1),
ordered AS (SELECT head, c, row_number() OVER (ORDER BY head) - 1 AS i FROM heads)
SELECT CAST(i AS INTEGER) AS range_id, CASE WHEN i = 0 THEN '' ELSE head END AS lo,
       lead(head) OVER (ORDER BY i) AS hi, CAST(c AS BIGINT) AS n_rows
FROM ordered ORDER BY range_id
