-- store_docs rows whose storeId is the canonical text of 1 to 5, with bucket.
SELECT *, CAST(CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END - 1 AS INTEGER) AS bucket FROM store_docs WHERE storeId IN ('1', '2', '3', '4', '5')
