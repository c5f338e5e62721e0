-- Rows per (isFraud, isFlaggedFraud) pair, nulls as their own value.
SELECT CAST(isFraud AS DOUBLE) AS label, CAST(isFlaggedFraud AS DOUBLE) AS prediction, count(*) AS n
FROM txn_log GROUP BY 1, 2
