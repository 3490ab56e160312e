-- Shape of each stored plan from the plan rows alone.
WITH pairs AS (SELECT DISTINCT plan_id, min_key, max_key FROM range_plans),
ordered AS (
  SELECT plan_id, min_key, max_key,
         row_number() OVER w AS i, count(*) OVER (PARTITION BY plan_id) AS n,
         lead(min_key) OVER w AS next_lo
  FROM pairs WINDOW w AS (PARTITION BY plan_id ORDER BY min_key, max_key NULLS LAST)),
seqs AS (
  SELECT plan_id, range_seq, lag(range_seq) OVER (PARTITION BY plan_id ORDER BY min_key, max_key NULLS LAST, range_seq) AS prev_seq
  FROM (SELECT DISTINCT plan_id, min_key, max_key, range_seq FROM range_plans)),
shape AS (
  SELECT plan_id, count(*) AS n_ranges,
         bool_or(i = 1 AND min_key = '') AS open_bottom,
         bool_or(i = n AND max_key IS NULL) AS open_top,
         count(*) FILTER (WHERE next_lo IS NOT NULL AND max_key IS NOT NULL AND max_key < next_lo) AS n_gaps,
         count(*) FILTER (WHERE next_lo IS NOT NULL AND (max_key IS NULL OR max_key > next_lo)) AS n_overlaps,
         count(*) FILTER (WHERE max_key IS NOT NULL AND max_key <= min_key) AS n_empty
  FROM ordered GROUP BY plan_id),
rep AS (SELECT plan_id, (SELECT count(*) FROM range_plans r WHERE r.plan_id = x.plan_id) - count(*) AS repeated
        FROM (SELECT DISTINCT * FROM range_plans) x GROUP BY plan_id),
seq AS (SELECT plan_id, count(*) FILTER (WHERE range_seq <= prev_seq) = 0 AS ok FROM seqs GROUP BY plan_id)
SELECT s.plan_id, CAST(n_ranges AS INTEGER) AS n_ranges, CAST(repeated AS INTEGER) AS repeated_rows,
       open_bottom, open_top, CAST(n_gaps AS INTEGER) AS n_gaps, CAST(n_overlaps AS INTEGER) AS n_overlaps,
       CAST(n_empty AS INTEGER) AS n_empty, seq.ok AS seq_in_key_order,
       open_bottom AND open_top AND n_gaps = 0 AND n_overlaps = 0 AND n_empty = 0 AS contiguous
FROM shape s JOIN rep USING (plan_id) JOIN seq USING (plan_id) ORDER BY plan_id
