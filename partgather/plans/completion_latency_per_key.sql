-- Time from each key's first message to the message that first completed it.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key, message_index ORDER BY seq) = 1 AS INT) AS is_new FROM msgs),
running AS (
  SELECT seq, key, arrival_ms, to_complete_at, row_number() OVER w AS version, sum(is_new) OVER w AS n_parts
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)),
firsts AS (SELECT key, arg_min(arrival_ms, seq) AS first_arrival_ms FROM msgs GROUP BY key),
done AS (
  SELECT key, arg_min(arrival_ms, seq) AS completed_arrival_ms, arg_min(version, seq) AS messages_to_complete
  FROM running WHERE to_complete_at = n_parts GROUP BY key)
SELECT d.key, f.first_arrival_ms, d.completed_arrival_ms, d.completed_arrival_ms - f.first_arrival_ms AS latency_ms,
       CAST(d.messages_to_complete AS BIGINT) AS messages_to_complete
FROM done d JOIN firsts f USING (key)
