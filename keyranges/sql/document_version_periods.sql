-- Each version that was a document's state at some time, and from when to when.
WITH versions AS (
    SELECT * FROM collection_docs QUALIFY row_number() OVER (PARTITION BY _id, _version) = 1
), periods AS (
    SELECT *, _ts AS valid_from,
           min(_ts) OVER (PARTITION BY _id ORDER BY _version ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM versions
)
SELECT * FROM periods WHERE valid_to IS NULL OR valid_to > valid_from
