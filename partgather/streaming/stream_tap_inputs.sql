-- Final output of the standing job after the whole table, in seq order: the same as the batch job.
SELECT source, CAST(count(DISTINCT seq) AS BIGINT) AS n_messages, CAST(count(DISTINCT key) AS BIGINT) AS n_keys
FROM part_messages WHERE key IS NOT NULL GROUP BY source
