-- The ten wire fields of every labelled transaction.
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFlaggedFraud
FROM txn_log
