-- Rows whose _ts is more than an hour before the newest _ts among rows that
-- arrived strictly earlier (by ingested_at).
WITH ordered AS (
  SELECT *, max(_ts) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS seen
  FROM collection_docs),
flagged AS (SELECT *, seen IS NOT NULL AND _ts < seen - INTERVAL 1 HOUR AS late FROM ordered)
SELECT _id, _version, _ts, ingested_at FROM flagged WHERE late
