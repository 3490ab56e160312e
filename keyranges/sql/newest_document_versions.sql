-- The row with the greatest _version of each _id.
SELECT d.* FROM collection_docs d
JOIN (SELECT _id, max(_version) AS v FROM collection_docs GROUP BY _id) m ON m._id = d._id AND m.v = d._version
QUALIFY row_number() OVER (PARTITION BY d._id) = 1
