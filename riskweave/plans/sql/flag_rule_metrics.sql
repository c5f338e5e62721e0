-- Accuracy and support-weighted F1 of isFlaggedFraud as a predictor of isFraud.
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS DOUBLE) AS tp
  FROM txn_log WHERE isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1)
)
SELECT CAST(tn + fp + fn + tp AS BIGINT) AS n,
       CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tn + fp + fn + tp > 0 THEN
         ((CASE WHEN tn > 0 THEN 2 * tn / ((tn + fn) + (tn + fp)) ELSE 0 END) * (tn + fp)
        + (CASE WHEN tp > 0 THEN 2 * tp / ((tp + fp) + (tp + fn)) ELSE 0 END) * (tp + fn))
         / (tn + fp + fn + tp) END AS f1
FROM c
