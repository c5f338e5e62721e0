-- Frequency-ranked indexes of type and fromTo, plus the null/unseen bucket.
WITH t AS (
  SELECT type, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM txn_log
), v AS (
  SELECT 'type' AS feature, type AS value FROM t
  UNION ALL
  SELECT 'fromTo', fromTo FROM t
), c AS (
  SELECT feature, value, count(*) AS freq FROM v GROUP BY feature, value
)
SELECT feature, value, freq,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY freq DESC, CAST(value AS BLOB)) - 1 AS INTEGER) AS idx
FROM c WHERE value IS NOT NULL
UNION ALL
SELECT f.feature, NULL, coalesce((SELECT freq FROM c WHERE c.feature = f.feature AND c.value IS NULL), 0),
       CAST((SELECT count(*) FROM c WHERE c.feature = f.feature AND c.value IS NOT NULL) AS INTEGER)
FROM (VALUES ('type'), ('fromTo')) f(feature)
