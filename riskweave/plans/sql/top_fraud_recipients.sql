-- The 20 recipients receiving the most frauds (ties by name).
SELECT nameDest, n, n_fraud, fraud_amount FROM (
  SELECT nameDest, count(*) AS n,
         count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
         coalesce(sum(amount) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL
                                      AND CAST(amount AS VARCHAR) NOT IN ('nan', '-nan')), 0.0) AS fraud_amount
  FROM txn_log WHERE nameDest IS NOT NULL GROUP BY nameDest
) WHERE n_fraud > 0
ORDER BY n_fraud DESC, nameDest
LIMIT 20
