-- Per recipient: rows, frauds, distinct senders and clean money received.
SELECT nameDest, count(*) AS n,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(DISTINCT nameOrig) AS n_senders,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT (CAST(amount AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS received
FROM txn_log GROUP BY nameDest
