-- Rows per hour of _ts and doc_type, leaving out late arrivals.
WITH ordered AS (
  SELECT *, max(_ts) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS seen
  FROM collection_docs),
flagged AS (SELECT *, seen IS NOT NULL AND _ts < seen - INTERVAL 1 HOUR AS late FROM ordered)
SELECT date_trunc('hour', _ts) AS window_start, doc_type, CAST(count(*) AS BIGINT) AS n_rows
FROM flagged WHERE NOT late GROUP BY ALL ORDER BY window_start, doc_type
