-- Part count and declared total after every distinct message, in seq order per key.
WITH msgs AS (
  SELECT DISTINCT seq, key, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key, message_index ORDER BY seq) = 1 AS INT) AS is_new FROM msgs)
SELECT seq, key, CAST(row_number() OVER w AS BIGINT) AS version, to_complete_at AS completed_at,
       CAST(sum(is_new) OVER w AS INT) AS n_parts,
       to_complete_at = CAST(sum(is_new) OVER w AS INT) AS is_complete
FROM marked WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
