-- Generations per key, cut where a message arrives over three days after the previous one.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
gaps AS (
  SELECT *, CAST(coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY key ORDER BY seq) > 259200000, true) AS INT) AS restart
  FROM msgs),
gens AS (
  SELECT *, CAST(sum(restart) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS INT) AS generation FROM gaps)
SELECT key, generation, min(seq) AS start_seq, max(seq) AS end_seq, CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(DISTINCT message_index) AS INT) AS n_parts, CAST(arg_max(to_complete_at, seq) AS INT) AS completed_at,
       arg_max(to_complete_at, seq) = count(DISTINCT message_index) AS is_complete
FROM gens GROUP BY key, generation
