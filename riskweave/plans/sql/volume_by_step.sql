-- Rows, frauds and clean amount per step.
SELECT step, count(*) AS n,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT (CAST(amount AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS total_amount
FROM txn_log GROUP BY step
