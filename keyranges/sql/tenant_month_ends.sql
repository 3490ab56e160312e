-- Documents and amounts of each tenant at every month end, as known then and now.
WITH versions AS (
    SELECT DISTINCT _id, _version, pk, amount, _ts, ingested_at FROM collection_docs
), months AS (
    SELECT DISTINCT date_trunc('month', _ts)::DATE AS month FROM collection_docs
), now_known AS (
    SELECT month, pk, amount FROM versions JOIN months ON _ts < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY _version DESC) = 1
), then_known AS (
    SELECT month, pk, amount FROM versions
    JOIN months ON _ts < month + INTERVAL 1 MONTH AND ingested_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY _version DESC) = 1
), both_views AS (
    SELECT month, pk, 1 AS n_then, coalesce(amount, 0) AS a_then, 0 AS n_now, 0 AS a_now FROM then_known
    UNION ALL
    SELECT month, pk, 0, 0, 1, coalesce(amount, 0) FROM now_known
)
SELECT month, pk, sum(n_then)::BIGINT AS documents_then, sum(a_then)::DECIMAL(22,2) AS amount_then,
       sum(n_now)::BIGINT AS documents_now, sum(a_now)::DECIMAL(22,2) AS amount_now
FROM both_views GROUP BY month, pk
