-- Documents that rows arriving after the bulk copy add or renew.
WITH copied AS (SELECT _id, max(_version) AS v FROM collection_docs WHERE ingested_at <= TIMESTAMP '2026-04-01' GROUP BY _id),
late AS (SELECT * FROM collection_docs WHERE ingested_at > TIMESTAMP '2026-04-01'
         QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _version DESC) = 1)
SELECT late.*, CASE WHEN copied.v IS NULL THEN 'insert' ELSE 'update' END AS change, copied.v AS copied_version
FROM late LEFT JOIN copied ON copied._id = late._id
WHERE copied.v IS NULL OR late._version > copied.v
