-- Transactions with a known sender-recipient kind, with serving features.
SELECT * FROM (
  SELECT txn_id, type, amount, step,
         CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo,
         step % 24 AS HourOfDay
  FROM txn_log
) WHERE fromTo IS NOT NULL
