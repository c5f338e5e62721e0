-- Message bytes decoded into the ten wire fields; anything but one JSON object gives nulls.
WITH decoded_text AS (
  SELECT *, regexp_replace(regexp_replace(decode(value), '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS t
  FROM wire_messages
), parsed AS (
  SELECT *, CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS j
  FROM decoded_text
), decoded AS (
  SELECT msg_id, partition_no, broker_ts, value,
         CASE WHEN json_type(j, '$.step') IN ('BIGINT', 'UBIGINT')
                  AND CAST(json_extract_string(j, '$.step') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.step') AS INTEGER) END AS step,
         CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type')
             WHEN json_type(j, '$.type') <> 'NULL' THEN CAST(json_extract(j, '$.type') AS VARCHAR) END AS type,
         CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE)
             WHEN json_type(j, '$.amount') = 'VARCHAR'
                  AND json_extract_string(j, '$.amount') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
             THEN CAST(replace(json_extract_string(j, '$.amount'), 'INF', 'Infinity') AS DOUBLE) END AS amount,
         CASE WHEN json_type(j, '$.nameOrig') = 'VARCHAR' THEN json_extract_string(j, '$.nameOrig')
             WHEN json_type(j, '$.nameOrig') <> 'NULL' THEN CAST(json_extract(j, '$.nameOrig') AS VARCHAR) END AS nameOrig,
         CASE WHEN json_type(j, '$.oldbalanceOrg') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(j, '$.oldbalanceOrg') AS DOUBLE)
             WHEN json_type(j, '$.oldbalanceOrg') = 'VARCHAR'
                  AND json_extract_string(j, '$.oldbalanceOrg') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
             THEN CAST(replace(json_extract_string(j, '$.oldbalanceOrg'), 'INF', 'Infinity') AS DOUBLE) END AS oldbalanceOrg,
         CASE WHEN json_type(j, '$.newbalanceOrig') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(j, '$.newbalanceOrig') AS DOUBLE)
             WHEN json_type(j, '$.newbalanceOrig') = 'VARCHAR'
                  AND json_extract_string(j, '$.newbalanceOrig') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
             THEN CAST(replace(json_extract_string(j, '$.newbalanceOrig'), 'INF', 'Infinity') AS DOUBLE) END AS newbalanceOrig,
         CASE WHEN json_type(j, '$.nameDest') = 'VARCHAR' THEN json_extract_string(j, '$.nameDest')
             WHEN json_type(j, '$.nameDest') <> 'NULL' THEN CAST(json_extract(j, '$.nameDest') AS VARCHAR) END AS nameDest,
         CASE WHEN json_type(j, '$.oldbalanceDest') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(j, '$.oldbalanceDest') AS DOUBLE)
             WHEN json_type(j, '$.oldbalanceDest') = 'VARCHAR'
                  AND json_extract_string(j, '$.oldbalanceDest') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
             THEN CAST(replace(json_extract_string(j, '$.oldbalanceDest'), 'INF', 'Infinity') AS DOUBLE) END AS oldbalanceDest,
         CASE WHEN json_type(j, '$.newbalanceDest') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(j, '$.newbalanceDest') AS DOUBLE)
             WHEN json_type(j, '$.newbalanceDest') = 'VARCHAR'
                  AND json_extract_string(j, '$.newbalanceDest') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
             THEN CAST(replace(json_extract_string(j, '$.newbalanceDest'), 'INF', 'Infinity') AS DOUBLE) END AS newbalanceDest,
         CASE WHEN json_type(j, '$.isFlaggedFraud') IN ('BIGINT', 'UBIGINT')
                  AND CAST(json_extract_string(j, '$.isFlaggedFraud') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.isFlaggedFraud') AS INTEGER) END AS isFlaggedFraud
  FROM parsed
)
SELECT msg_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFlaggedFraud FROM decoded
