-- Domain of the canonical integer storeId values of store_docs and the rows
-- outside numbering.
WITH t AS (SELECT CASE WHEN CAST(TRY_CAST(storeId AS INTEGER) AS VARCHAR) = storeId THEN TRY_CAST(storeId AS INTEGER) END AS n FROM store_docs)
SELECT CAST(min(n) AS INTEGER) AS lowest, CAST(max(n) AS INTEGER) AS highest,
       CAST(count(n) AS BIGINT) AS n_rows, CAST(count(DISTINCT n) AS BIGINT) AS n_numbers,
       CAST(count(*) - count(n) AS BIGINT) AS n_other
FROM t
