-- Each key's aggregate as stored JSON.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_max(arrival_ms, seq) AS ms, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index),
agg AS (
  SELECT key, CAST(arg_max(tc, last_seq) AS INT) AS completed_at,
         '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
  FROM parts GROUP BY key)
SELECT key, to_json(key) AS key_json, '{"completedAt":' || completed_at || ',"payload":' || payload_json || '}' AS value_json
FROM agg
