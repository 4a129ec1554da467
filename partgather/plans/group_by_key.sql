-- Each key's group: distinct messages and inputs, first and last seq.
SELECT key, CAST(count(DISTINCT seq) AS BIGINT) AS n_messages, CAST(count(DISTINCT source) AS INT) AS n_sources,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM part_messages WHERE key IS NOT NULL GROUP BY key
