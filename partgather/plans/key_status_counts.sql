-- Keys and parts per completion status.
WITH msgs AS (
  SELECT DISTINCT seq, key, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, max(seq) AS last_seq, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index),
agg AS (
  SELECT key, arg_max(tc, last_seq) AS completed_at, count(*) AS n_parts FROM parts GROUP BY key)
SELECT CASE WHEN n_parts = completed_at THEN 'complete' WHEN n_parts < completed_at THEN 'short' ELSE 'over' END AS status,
       CAST(count(*) AS BIGINT) AS n_keys, CAST(sum(n_parts) AS BIGINT) AS n_parts_total
FROM agg GROUP BY 1
