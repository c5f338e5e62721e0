-- Per sender: rows, frauds, flags, servable rows and first and last step.
SELECT nameOrig, count(*) AS n,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS n_flagged,
       count(*) FILTER (WHERE fromTo IS NOT NULL) AS n_servable,
       min(step) AS first_step, max(step) AS last_step
FROM (SELECT *, CASE WHEN contains(nameOrig, 'C') AND contains(nameDest, 'C') THEN 'CC'
            WHEN contains(nameOrig, 'C') AND contains(nameDest, 'M') THEN 'CM'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'C') THEN 'MC'
            WHEN contains(nameOrig, 'M') AND contains(nameDest, 'M') THEN 'MM' END AS fromTo FROM txn_log)
GROUP BY nameOrig
