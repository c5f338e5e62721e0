-- Fraud rate by the sender's 24-step transaction count, in power-of-two bands.
WITH per_step AS (
  SELECT nameOrig, step, count(*) AS n,
         count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
         count(*) FILTER (WHERE isFraud IN (0, 1)) AS n_labelled
  FROM txn_log GROUP BY nameOrig, step
), v AS (
  SELECT *, CASE WHEN nameOrig IS NOT NULL AND step IS NOT NULL THEN
         sum(n) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) END AS velocity
  FROM per_step
)
SELECT CAST(1 AS BIGINT) << (length(bin(velocity)) - 1) AS velocity_band,
       sum(n) AS n, sum(n_fraud) AS n_fraud,
       CASE WHEN sum(n_labelled) > 0 THEN sum(n_fraud) / sum(n_labelled) END AS fraud_rate
FROM v GROUP BY 1
