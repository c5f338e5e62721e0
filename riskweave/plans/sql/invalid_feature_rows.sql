-- Rows feature assembly drops: first null-or-NaN checked column and the count.
WITH b AS (
  SELECT txn_id,
         step IS NULL AS b1,
         amount IS NULL OR (CAST(amount AS VARCHAR) IN ('nan', '-nan')) AS b2,
         oldbalanceOrg IS NULL OR (CAST(oldbalanceOrg AS VARCHAR) IN ('nan', '-nan')) AS b3,
         newbalanceOrig IS NULL OR (CAST(newbalanceOrig AS VARCHAR) IN ('nan', '-nan')) AS b4,
         newbalanceDest IS NULL OR (CAST(newbalanceDest AS VARCHAR) IN ('nan', '-nan')) AS b5,
         oldbalanceDest IS NULL OR (CAST(oldbalanceDest AS VARCHAR) IN ('nan', '-nan')) AS b6
  FROM txn_log
)
SELECT txn_id,
       CASE WHEN b1 THEN 'step' WHEN b2 THEN 'amount' WHEN b3 THEN 'oldbalanceOrg'
            WHEN b4 THEN 'newbalanceOrig' WHEN b5 THEN 'newbalanceDest' ELSE 'oldbalanceDest' END AS bad_column,
       CAST(b1::INT + b2::INT + b3::INT + b4::INT + b5::INT + b6::INT AS INTEGER) AS n_bad
FROM b WHERE b1 OR b2 OR b3 OR b4 OR b5 OR b6
