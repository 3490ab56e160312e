-- collection_docs rows of stores 1 to 20 (canonical storeId text) with
-- bucket = number - 1, which is also the partition holding them.
SELECT _id, _version, storeId, CAST(CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END - 1 AS INTEGER) AS bucket,
       CAST(CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END - 1 AS INTEGER) AS part_index
FROM collection_docs WHERE storeId IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20')
