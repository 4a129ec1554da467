-- Declared total of each key's highest-seq message.
SELECT key, CAST(arg_max(to_complete_at, seq) AS INT) AS completed_at, max(seq) AS last_seq
FROM part_messages WHERE key IS NOT NULL GROUP BY key
