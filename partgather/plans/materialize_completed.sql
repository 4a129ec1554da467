-- Keys complete after their last message, with version and aggregate.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
         arg_max(arrival_ms, seq) AS ms, arg_max(to_complete_at, seq) AS tc
  FROM msgs GROUP BY key, message_index),
agg AS (
  SELECT key, CAST(sum(n) AS BIGINT) AS version, CAST(arg_max(tc, last_seq) AS INT) AS completed_at,
         CAST(count(*) AS INT) AS n_parts,
         '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
  FROM parts GROUP BY key)
SELECT key, version, completed_at, payload_json FROM agg WHERE completed_at = n_parts
