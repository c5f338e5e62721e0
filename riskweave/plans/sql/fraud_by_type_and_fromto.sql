-- Rows, frauds, flags and total amount per (type, fromTo).
SELECT type, fromTo, count(*) AS n,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS n_flagged,
       sum(amount) AS total_amount
FROM (SELECT *, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM txn_log)
GROUP BY type, fromTo
