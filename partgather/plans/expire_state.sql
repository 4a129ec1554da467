-- Live keys over their latest generation with a retention of three days.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
gaps AS (
  SELECT *, CAST(coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY key ORDER BY seq) > 259200000, true) AS INT) AS restart
  FROM msgs),
starts AS (SELECT *, max(CASE WHEN restart = 1 THEN seq END) OVER (PARTITION BY key) AS start_seq FROM gaps)
SELECT key, min(start_seq) AS start_seq, CAST(arg_max(to_complete_at, seq) AS INT) AS completed_at,
       CAST(count(DISTINCT message_index) AS INT) AS n_parts
FROM starts WHERE seq >= start_seq GROUP BY key
HAVING max(arrival_ms) >= (SELECT max(arrival_ms) FROM msgs) - 259200000
