-- Messages as JSON key and value text (keys here need no escaping beyond quotes and backslashes).
SELECT DISTINCT seq, to_json(key) AS key_json,
       '{"messageIndex":' || message_index || ',"toCompleteAt":' || to_complete_at || '}' AS value_json
FROM part_messages WHERE key IS NOT NULL
