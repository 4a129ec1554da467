-- Completed-table changes per UTC hour of arrival and kind.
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
  FROM running)
SELECT make_timestamp((arrival_ms - arrival_ms % 3600000) * 1000) AT TIME ZONE 'UTC' AS hour,
       CASE WHEN done THEN 'upsert' ELSE 'delete' END AS op,
       CAST(count(*) AS BIGINT) AS n_changes, CAST(count(DISTINCT key) AS BIGINT) AS n_keys
FROM steps WHERE done OR was_done GROUP BY 1, 2
