-- store_docs rows of stores 1 to 5 with bucket = number - 1 = partition.
SELECT _id, storeId, CAST(CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END - 1 AS INTEGER) AS bucket, CAST(CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END - 1 AS INTEGER) AS part_index
FROM store_docs WHERE storeId IN ('1', '2', '3', '4', '5')
