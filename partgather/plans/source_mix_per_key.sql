-- Per key and input: distinct messages and distinct part numbers.
SELECT key, source, CAST(count(DISTINCT seq) AS BIGINT) AS n_messages, CAST(count(DISTINCT message_index) AS INT) AS n_parts
FROM part_messages WHERE key IS NOT NULL GROUP BY key, source
