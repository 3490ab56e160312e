-- collection_docs rows with '5' <= _id < 'a' in code point order.
SELECT * FROM collection_docs WHERE _id >= '5' AND _id < 'a'
