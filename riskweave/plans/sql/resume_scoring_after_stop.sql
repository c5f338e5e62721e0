-- Scorable messages scored with the stored model: decode, drop unknown kinds and bad numbers,
-- scale, walk each tree, average the class-1 shares.
WITH RECURSIVE decoded_text AS (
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
), t AS (
  SELECT msg_id AS rid, * FROM (SELECT *, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM decoded)
  WHERE fromTo IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
    AND newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL
    AND CAST(amount AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(oldbalanceOrg AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(newbalanceOrig AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(newbalanceDest AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(oldbalanceDest AS VARCHAR) NOT IN ('nan', '-nan')
), v AS (
  SELECT rid, list_concat(
         [CAST(step AS DOUBLE), amount, oldbalanceOrg, newbalanceOrig, newbalanceDest, oldbalanceDest,
          CAST(step % 24 AS DOUBLE)],
         (SELECT list(CASE WHEN t.type = p.label THEN 1.0 ELSE 0.0 END ORDER BY p.slot)
          FROM model_params p WHERE p.stage = 'type'),
         (SELECT list(CASE WHEN t.fromTo = p.label THEN 1.0 ELSE 0.0 END ORDER BY p.slot)
          FROM model_params p WHERE p.stage = 'fromTo')) AS f
  FROM t
), r AS (
  SELECT list(lo ORDER BY slot) AS lo, list(hi ORDER BY slot) AS hi FROM model_params WHERE stage = 'scale'
), x AS (
  SELECT rid, list_transform(range(1, len(f) + 1), lambda i: CASE WHEN r.hi[i] = r.lo[i] THEN 0.5
                                                        ELSE (f[i] - r.lo[i]) / (r.hi[i] - r.lo[i]) END) AS s
  FROM v, r
), nodes AS (
  SELECT DISTINCT tree_id, node_id, left_child, right_child, feature_index, threshold,
         impurity_stats[2] / (impurity_stats[1] + impurity_stats[2]) AS share
  FROM forest_nodes
), walk(rid, tree_id, node_id) AS (
  SELECT x.rid, n.tree_id, 0 FROM x, (SELECT DISTINCT tree_id FROM nodes) n
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN x.s[n.feature_index + 1] <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN x ON x.rid = w.rid
  WHERE n.left_child >= 0
), prob AS (
  SELECT w.rid, sum(n.share) / count(*) AS fraud_probability
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child < 0
  GROUP BY w.rid
)
SELECT t.msg_id, t.type, t.amount,
       CASE WHEN prob.fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END AS fraud_prediction,
       prob.fraud_probability
FROM t JOIN prob ON prob.rid = t.rid
