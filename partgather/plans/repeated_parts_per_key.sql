-- Keys with parts carried by two or more distinct messages.
WITH msgs AS (
  SELECT DISTINCT seq, key, message_index FROM part_messages WHERE key IS NOT NULL),
per_part AS (SELECT key, message_index, count(*) AS copies FROM msgs GROUP BY key, message_index)
SELECT key, CAST(count(*) FILTER (WHERE copies > 1) AS INT) AS n_repeated_parts,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra_messages, CAST(max(copies) AS INT) AS max_copies
FROM per_part GROUP BY key HAVING count(*) FILTER (WHERE copies > 1) > 0
