-- Messages written as wire records, one per distinct seq: topic per input, JSON key and value bytes.
SELECT DISTINCT 'parts.in.' || source AS topic, seq AS "offset",
       encode(to_json(key)) AS key,
       encode('{"messageIndex":' || message_index || ',"toCompleteAt":' || to_complete_at || '}') AS value,
       make_timestamp(arrival_ms * 1000) AT TIME ZONE 'UTC' AS timestamp
FROM part_messages WHERE key IS NOT NULL
