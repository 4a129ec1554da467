-- Keys idle for more than three days before the latest arrival.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
parts AS (
  SELECT key, message_index, max(seq) AS last_seq, arg_max(to_complete_at, seq) AS tc FROM msgs GROUP BY key, message_index),
agg AS (SELECT key, arg_max(tc, last_seq) AS completed_at, count(*) AS n_parts FROM parts GROUP BY key),
last_seen AS (SELECT key, max(arrival_ms) AS last_arrival_ms FROM msgs GROUP BY key),
t AS (SELECT max(arrival_ms) AS t FROM msgs)
SELECT l.key, l.last_arrival_ms, t.t - l.last_arrival_ms AS idle_ms, a.completed_at = a.n_parts AS was_complete
FROM last_seen l JOIN agg a USING (key) CROSS JOIN t
WHERE l.last_arrival_ms < t.t - 259200000
