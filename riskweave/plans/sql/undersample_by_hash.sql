-- Every fraud row and the non-fraud rows whose keyed hash is below n1 / n0 (capped at 1).
WITH f AS (
  SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         oldbalanceDest, newbalanceDest, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo, step % 24 AS HourOfDay,
         CAST(isFraud AS DOUBLE) AS label
  FROM txn_log
), c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM f
)
SELECT f.* FROM f, c
WHERE f.label IN (0, 1)
  AND (c.n0 = 0 OR c.n1 = 0 OR f.label = 1
       OR ('0x' || substr(md5(concat('balance:42:', f.txn_id)), 1, 8))::BIGINT / 4294967296.0
          < least(c.n1 / c.n0, 1.0))
