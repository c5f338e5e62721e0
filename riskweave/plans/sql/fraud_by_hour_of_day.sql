-- Rows, frauds and fraud rate per hour of day (sign kept).
SELECT step % 24 AS HourOfDay, count(*) AS n,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE isFraud IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE isFraud = 1) / count(*) FILTER (WHERE isFraud IN (0, 1)) END AS fraud_rate
FROM txn_log GROUP BY 1
