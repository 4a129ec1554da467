-- Keys and parts held at the end of every hour with an arrival, with three days' retention and without.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index FROM part_messages WHERE key IS NOT NULL),
gaps AS (
  SELECT *, CAST(coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY key ORDER BY seq) > 259200000, true) AS INT) AS restart
  FROM msgs),
gens AS (
  SELECT *, sum(restart) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS generation FROM gaps),
parts AS (
  SELECT key, generation, message_index, min(arrival_ms) AS first_ms,
         max(max(arrival_ms)) OVER (PARTITION BY key, generation) AS last_ms
  FROM gens GROUP BY key, generation, message_index),
hours AS (SELECT DISTINCT arrival_ms // 3600000 * 3600000 AS start_ms FROM msgs),
held AS (
  SELECT start_ms, count(DISTINCT (key, generation)) AS n_states, count(key) AS n_parts
  FROM hours LEFT JOIN parts ON first_ms < start_ms + 3600000 AND last_ms >= start_ms + 3599999 - 259200000 GROUP BY start_ms),
firsts AS (SELECT key, message_index, min(arrival_ms) AS first_ms FROM msgs GROUP BY key, message_index),
kept AS (
  SELECT start_ms, count(DISTINCT key) AS n_keys_kept, count(*) AS n_parts_kept
  FROM hours JOIN firsts ON first_ms < start_ms + 3600000 GROUP BY start_ms)
SELECT make_timestamp(start_ms * 1000) AT TIME ZONE 'UTC' AS hour, CASE WHEN n_parts = 0 THEN 0 ELSE n_states END AS n_states, n_parts, n_keys_kept, n_parts_kept
FROM held JOIN kept USING (start_ms)
