-- Rows of store_docs whose storeId is '1' to '5' exactly.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM store_docs WHERE storeId IN ('1', '2', '3', '4', '5')
