-- The feature vector under the stored model's category labels.
WITH t AS (
  SELECT *, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM txn_log
  WHERE step IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
  AND newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL
  AND NOT (CAST(amount AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(oldbalanceOrg AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(newbalanceOrig AS VARCHAR) IN ('nan', '-nan'))
  AND NOT (CAST(newbalanceDest AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(oldbalanceDest AS VARCHAR) IN ('nan', '-nan'))
)
SELECT t.txn_id,
       list_concat(
         [CAST(step AS DOUBLE), amount, oldbalanceOrg, newbalanceOrig, newbalanceDest, oldbalanceDest,
          CAST(step % 24 AS DOUBLE)],
         (SELECT list(CASE WHEN t.type = p.label THEN 1.0 ELSE 0.0 END ORDER BY p.slot)
          FROM model_params p WHERE p.stage = 'type'),
         (SELECT list(CASE WHEN t.fromTo = p.label THEN 1.0 ELSE 0.0 END ORDER BY p.slot)
          FROM model_params p WHERE p.stage = 'fromTo')) AS features
FROM t
