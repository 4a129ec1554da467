-- State of every key at the end of each day on which it had messages. Later days fold after earlier ones.
WITH messages AS (
    SELECT DISTINCT seq, key, message_index, to_complete_at, CAST(floor(arrival_ms / 86400000.0) AS INT) AS day
    FROM part_messages
    WHERE key IS NOT NULL
),
touched AS (
    SELECT key, day, count(*) AS n, arg_max(to_complete_at, seq) AS total FROM messages GROUP BY key, day
),
new_parts AS (
    SELECT key, day, count(*) AS n_new
    FROM (SELECT key, message_index, min(day) AS day FROM messages GROUP BY key, message_index)
    GROUP BY key, day
),
states AS (
    SELECT key, day, n, total = sum(coalesce(n_new, 0)) OVER (PARTITION BY key ORDER BY day) AS complete
    FROM touched LEFT JOIN new_parts USING (key, day)
),
changes AS (
    SELECT *, coalesce(lag(complete) OVER (PARTITION BY key ORDER BY day), false) AS was FROM states
),
days AS (
    SELECT day, sum(n) AS n_messages, count(*) AS n_keys,
           count(*) FILTER (complete AND NOT was) AS n_completed,
           count(*) FILTER (was AND NOT complete) AS n_undone
    FROM changes GROUP BY day
)
SELECT CAST(DATE '1970-01-01' + day AS DATE) AS run_date, CAST(n_messages AS BIGINT) AS n_messages, n_keys, n_completed, n_undone,
       CAST(sum(n_completed - n_undone) OVER (ORDER BY day) AS BIGINT) AS completed_total
FROM days
