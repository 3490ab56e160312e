-- store_docs rows a read of stores 1 to 5 leaves out, with the reason.
WITH t AS (SELECT _id, storeId, CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END AS n FROM store_docs)
SELECT _id, storeId,
       CASE WHEN storeId IS NULL THEN 'null' WHEN n IS NULL THEN 'not_canonical' ELSE 'out_of_domain' END AS reason
FROM t WHERE storeId IS NULL OR n IS NULL OR n NOT BETWEEN 1 AND 5
