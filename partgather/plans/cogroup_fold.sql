-- The general fold with the standard step equals the cogrouped aggregate per key.
WITH msgs AS (
  SELECT DISTINCT seq, key, source, arrival_ms, message_index, to_complete_at
  FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_max(arrival_ms, seq) AS ms, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index)
SELECT key, CAST(arg_max(tc, last_seq) AS INT) AS completed_at, CAST(count(*) AS INT) AS n_parts,
       '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
, CAST(arg_max(tc, last_seq) AS INT) = CAST(count(*) AS INT) AS is_complete
FROM parts GROUP BY key
