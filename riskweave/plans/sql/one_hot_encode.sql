-- Indexes fitted on the history (count desc, value asc), then one-hot blocks.
WITH t AS (
  SELECT txn_id, type, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM txn_log
), ti AS (
  SELECT type AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(type AS BLOB)) - 1 AS DOUBLE) AS idx
  FROM t WHERE type IS NOT NULL GROUP BY type
), ki AS (
  SELECT fromTo AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(fromTo AS BLOB)) - 1 AS DOUBLE) AS idx
  FROM t WHERE fromTo IS NOT NULL GROUP BY fromTo
), x AS (
  SELECT t.txn_id,
         coalesce(ti.idx, (SELECT count(*) FROM ti)) AS type_idx,
         coalesce(ki.idx, (SELECT count(*) FROM ki)) AS fromTo_idx
  FROM t LEFT JOIN ti ON t.type = ti.value LEFT JOIN ki ON t.fromTo = ki.value
)
SELECT txn_id, CAST(type_idx AS DOUBLE) AS type_idx, CAST(fromTo_idx AS DOUBLE) AS fromTo_idx,
       list_transform(range(0, (SELECT count(*) FROM ti)), lambda i: CASE WHEN i = type_idx THEN 1.0 ELSE 0.0 END) AS type_ohe,
       list_transform(range(0, (SELECT count(*) FROM ki)), lambda i: CASE WHEN i = fromTo_idx THEN 1.0 ELSE 0.0 END) AS fromTo_ohe
FROM x
