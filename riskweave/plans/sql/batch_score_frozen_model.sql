-- Stored-model scores: scale the vector, walk each tree to a leaf, average the class-1 shares.
WITH RECURSIVE
t AS (
  SELECT row_number() OVER () AS rid, *, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo
  FROM txn_log
  WHERE step IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
    AND newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL
    AND NOT (CAST(amount AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(oldbalanceOrg AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(newbalanceOrig AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(newbalanceDest AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(oldbalanceDest AS VARCHAR) IN ('nan', '-nan'))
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
), scored AS (
  SELECT t.*, prob.fraud_probability,
         CASE WHEN prob.fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END AS fraud_prediction
  FROM t JOIN prob ON prob.rid = t.rid
)
SELECT txn_id, fraud_probability, fraud_prediction FROM scored
