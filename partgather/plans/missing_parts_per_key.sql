-- Part numbers 1..N of each key that no message carried.
WITH msgs AS (
  SELECT DISTINCT seq, key, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
totals AS (SELECT key, arg_max(to_complete_at, seq) AS n FROM msgs GROUP BY key),
expected AS (
  SELECT key, CAST(unnest(generate_series(1, n)) AS INT) AS message_index FROM totals WHERE n >= 1)
SELECT e.key, e.message_index FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM msgs m WHERE m.key = e.key AND m.message_index = e.message_index)
