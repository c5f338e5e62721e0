-- Per sender and step: rows and clean amount, and over the 24 steps ending there.
WITH per_step AS (
  SELECT nameOrig, step, count(*) AS n,
         coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND CAST(amount AS VARCHAR) NOT IN ('nan', '-nan')), 0.0) AS amount
  FROM txn_log WHERE step IS NOT NULL AND nameOrig IS NOT NULL GROUP BY nameOrig, step
)
SELECT nameOrig, step, n, amount,
       sum(n) OVER w AS n_window,
       sum(amount) OVER w AS amount_window
FROM per_step
WINDOW w AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
