-- Rows per class and the minority-to-majority ratio.
SELECT count(*) FILTER (WHERE label = 0) AS n0,
       count(*) FILTER (WHERE label = 1) AS n1,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS n_other,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 0) END AS ratio
FROM (SELECT CAST(isFraud AS DOUBLE) AS label FROM txn_log)
