-- Newest documents and articles per canonical store number, side by side.
WITH d AS (SELECT _id, max(_version) AS v FROM collection_docs GROUP BY _id),
newest AS (SELECT DISTINCT c._id, c.storeId, c.amount FROM collection_docs c JOIN d ON d._id = c._id AND d.v = c._version),
articles AS (SELECT DISTINCT _id, storeId, qty, price FROM store_docs),
a AS (SELECT TRY_CAST(storeId AS INTEGER) AS store, count(*) AS n, coalesce(sum(amount), 0) AS total FROM newest
      WHERE CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId GROUP BY 1),
b AS (SELECT TRY_CAST(storeId AS INTEGER) AS store, count(*) AS n, coalesce(sum(CAST(qty AS DECIMAL(10,0)) * price), 0) AS total FROM articles
      WHERE CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId GROUP BY 1)
SELECT coalesce(a.store, b.store) AS store, CAST(coalesce(a.n, 0) AS BIGINT) AS n_documents,
       CAST(coalesce(a.total, 0) AS DECIMAL(22,2)) AS total_amount, CAST(coalesce(b.n, 0) AS BIGINT) AS n_articles,
       CAST(coalesce(b.total, 0) AS DECIMAL(31,2)) AS stock_value
FROM a FULL JOIN b ON a.store = b.store
