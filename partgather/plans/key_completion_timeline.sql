-- Periods of completeness per key, cut by the deletes of its changelog.
WITH msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key, message_index ORDER BY seq) = 1 AS INT) AS is_new FROM msgs),
running AS (
  SELECT seq, key, arrival_ms, to_complete_at, sum(is_new) OVER w AS n_parts
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)),
steps AS (
  SELECT *, to_complete_at = n_parts AS done,
         coalesce(lag(to_complete_at = n_parts) OVER (PARTITION BY key ORDER BY seq), false) AS was_done
  FROM running),
changes AS (
  SELECT key, seq, arrival_ms, CASE WHEN done THEN 'upsert' ELSE 'delete' END AS op FROM steps WHERE done OR was_done),
numbered AS (
  SELECT *, CAST(1 + sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
                 - CASE WHEN op = 'delete' THEN 1 ELSE 0 END AS INT) AS period
  FROM changes)
SELECT key, period, min(seq) FILTER (WHERE op = 'upsert') AS from_seq, max(seq) FILTER (WHERE op = 'delete') AS to_seq,
       arg_min(arrival_ms, seq) FILTER (WHERE op = 'upsert') AS from_arrival_ms,
       arg_max(arrival_ms, seq) FILTER (WHERE op = 'delete') AS to_arrival_ms,
       CAST(count(*) FILTER (WHERE op = 'upsert') AS BIGINT) AS n_upserts
FROM numbered GROUP BY key, period HAVING count(*) FILTER (WHERE op = 'upsert') > 0
