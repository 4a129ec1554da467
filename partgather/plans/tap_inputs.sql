-- Per input: distinct messages and distinct keys.
SELECT source, CAST(count(DISTINCT seq) AS BIGINT) AS n_messages, CAST(count(DISTINCT key) AS BIGINT) AS n_keys
FROM part_messages WHERE key IS NOT NULL GROUP BY source
