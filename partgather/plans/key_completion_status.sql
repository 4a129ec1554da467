-- Completion status per key.
WITH msgs AS (
  SELECT DISTINCT seq, key, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, max(seq) AS last_seq, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index),
agg AS (
  SELECT key, CAST(arg_max(tc, last_seq) AS INT) AS completed_at, CAST(count(*) AS INT) AS n_parts
  FROM parts GROUP BY key)
SELECT key, completed_at, n_parts,
       CASE WHEN n_parts = completed_at THEN 'complete' WHEN n_parts < completed_at THEN 'short' ELSE 'over' END AS status,
       CAST(CASE WHEN n_parts < completed_at THEN completed_at - n_parts ELSE 0 END AS INT) AS missing
FROM agg
