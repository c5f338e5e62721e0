-- Balanced rows split by a keyed hash of txn_id: train below 0.8.
WITH f AS (
  SELECT txn_id, CAST(isFraud AS DOUBLE) AS label FROM txn_log
), c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM f
), b AS (
  SELECT f.* FROM f, c
  WHERE f.label IN (0, 1)
    AND (c.n0 = 0 OR c.n1 = 0 OR f.label = 1
         OR ('0x' || substr(md5(concat('balance:42:', f.txn_id)), 1, 8))::BIGINT / 4294967296.0
            < least(c.n1 / c.n0, 1.0))
)
SELECT txn_id, label,
       CASE WHEN ('0x' || substr(md5(concat('split:42:', txn_id)), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part
FROM b
