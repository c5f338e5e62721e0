-- Per type: frauds, flags, caught frauds, false alarms and recall of the flag.
SELECT type,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS n_flagged,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS n_caught,
       count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 0) AS n_false_alarm,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0
            THEN count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) / count(*) FILTER (WHERE isFraud = 1) END AS recall
FROM txn_log GROUP BY type
