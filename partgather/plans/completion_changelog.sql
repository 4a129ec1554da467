-- Upserts and deletes of the completed-keys table, with the payload as of each upsert.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key, message_index ORDER BY seq) = 1 AS INT) AS is_new FROM msgs),
running AS (
  SELECT seq, key, to_complete_at,
         row_number() OVER w AS version, sum(is_new) OVER w AS n_parts
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)),
steps AS (
  SELECT *, to_complete_at = n_parts AS done,
         coalesce(lag(to_complete_at = n_parts) OVER (PARTITION BY key ORDER BY seq), false) AS was_done
  FROM running),
changes AS (
  SELECT seq, key, version, CASE WHEN done THEN 'upsert' ELSE 'delete' END AS op,
         CASE WHEN done THEN to_complete_at END AS completed_at
  FROM steps WHERE done OR was_done),
upsert_parts AS (
  SELECT c.seq AS change_seq, m.message_index, min(m.seq) AS first_seq, arg_max(m.arrival_ms, m.seq) AS ms
  FROM changes c JOIN msgs m ON m.key = c.key AND m.seq <= c.seq
  WHERE c.op = 'upsert'
  GROUP BY c.seq, m.message_index),
payloads AS (
  SELECT change_seq, '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
  FROM upsert_parts GROUP BY change_seq)
SELECT c.seq, c.key, CAST(c.version AS BIGINT) AS version, c.op, c.completed_at, p.payload_json
FROM changes c LEFT JOIN payloads p ON p.change_seq = c.seq
