-- Aggregates from the messages that had arrived by 2026-03-16 00:00 UTC.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at
  FROM part_messages WHERE key IS NOT NULL AND arrival_ms <= 1773619200000),
parts AS (
  SELECT key, message_index, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_max(arrival_ms, seq) AS ms, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index)
SELECT key, CAST(arg_max(tc, last_seq) AS INT) AS completed_at, CAST(count(*) AS INT) AS n_parts,
       '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
FROM parts GROUP BY key
