-- State of a key after each message; the payload is folded again up to the last complete one.
WITH messages AS (
    SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS version,
           seq = min(seq) OVER (PARTITION BY key, message_index) AS is_new
    FROM messages
),
steps AS (
    SELECT *, to_complete_at = count(*) FILTER (is_new) OVER (PARTITION BY key ORDER BY seq) AS complete FROM flagged
),
last_complete AS (
    SELECT key, max(version) AS version FROM steps WHERE complete GROUP BY key
),
undone AS (
    SELECT key, l.version, s.seq AS undone_seq, s.message_index AS undone_index
    FROM last_complete l JOIN steps s USING (key) WHERE s.version = l.version + 1
),
parts AS (
    SELECT s.key, s.message_index, min(s.seq) AS first_seq, arg_max(s.arrival_ms, s.seq) AS ms
    FROM steps s JOIN undone u USING (key) WHERE s.version <= u.version GROUP BY ALL
)
SELECT u.key, u.version, s.to_complete_at AS completed_at,
       (SELECT '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}'
        FROM parts p WHERE p.key = u.key) AS payload_json,
       undone_seq, undone_index
FROM undone u JOIN steps s ON s.key = u.key AND s.version = u.version
