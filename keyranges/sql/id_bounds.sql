-- Least and greatest _id in code point order.
SELECT min(_id) AS min_key, max(_id) AS max_key FROM collection_docs
