-- Per partition: messages, and re-sends of the exact bytes of an earlier message.
WITH f AS (
  SELECT value, arg_min(partition_no, msg_id) AS partition_no FROM wire_messages WHERE value IS NOT NULL GROUP BY value
), fp AS (
  SELECT partition_no, count(*) AS n_first FROM f GROUP BY partition_no
), p AS (
  SELECT partition_no, count(*) AS n, count(value) AS n_valued FROM wire_messages GROUP BY partition_no
)
SELECT p.partition_no, p.n, p.n_valued - coalesce(fp.n_first, 0) AS n_resent
FROM p LEFT JOIN fp ON fp.partition_no = p.partition_no
