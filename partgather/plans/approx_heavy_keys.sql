-- Keys holding at least 0.75% of good records, with their counts.
-- Decoding: UTF-8 JSON key (string or number) and message object with lenient INT fields.
WITH raw AS (
  SELECT topic, "partition", "offset", key AS raw_key, value AS raw_value, timestamp,
         try(decode(key)) AS kt, try(decode(value)) AS vt
  FROM topic_records),
typed AS (
  SELECT *,
         CASE WHEN kt IS NOT NULL AND json_valid(kt) THEN json_type(kt) END AS k_kind,
         CASE WHEN vt IS NOT NULL AND json_valid(vt)
                   AND (json_type(vt) <> 'OBJECT' OR len(json_keys(vt)) = len(list_distinct(json_keys(vt))))
              THEN json_type(vt) END AS v_kind
  FROM raw),
fields AS (
  SELECT *,
         CASE WHEN v_kind = 'OBJECT' THEN json_type(vt, '$.messageIndex') END AS i_kind,
         CASE WHEN v_kind = 'OBJECT' THEN json_type(vt, '$.toCompleteAt') END AS n_kind
  FROM typed),
ints AS (
  SELECT *,
         CASE WHEN i_kind IS NULL OR i_kind = 'NULL' THEN 0
              WHEN i_kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   AND trunc(json_extract(vt, '$.messageIndex')::DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(json_extract(vt, '$.messageIndex')::DOUBLE) AS INTEGER)
              WHEN i_kind = 'VARCHAR' AND regexp_full_match(json_extract_string(vt, '$.messageIndex'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(vt, '$.messageIndex') AS INTEGER)
         END AS i_val,
         CASE WHEN n_kind IS NULL OR n_kind = 'NULL' THEN 0
              WHEN n_kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   AND trunc(json_extract(vt, '$.toCompleteAt')::DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(json_extract(vt, '$.toCompleteAt')::DOUBLE) AS INTEGER)
              WHEN n_kind = 'VARCHAR' AND regexp_full_match(json_extract_string(vt, '$.toCompleteAt'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(vt, '$.toCompleteAt') AS INTEGER)
         END AS n_val
  FROM fields),
states AS (
  SELECT *,
         CASE WHEN raw_key IS NULL THEN 'null' WHEN k_kind IS NULL THEN 'bad' WHEN k_kind = 'NULL' THEN 'null'
              WHEN k_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'ok' ELSE 'bad' END AS k_state,
         CASE WHEN raw_key IS NULL THEN NULL WHEN kt IS NULL THEN 'key: invalid UTF-8'
              WHEN k_kind IS NULL THEN 'key: malformed JSON'
              WHEN k_kind IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN NULL
              ELSE 'key: not a JSON string or number' END AS k_error,
         CASE WHEN raw_value IS NULL THEN 'null' WHEN v_kind IS NULL THEN 'bad' WHEN v_kind = 'NULL' THEN 'null'
              WHEN v_kind <> 'OBJECT' OR i_val IS NULL OR n_val IS NULL THEN 'bad' ELSE 'ok' END AS v_state,
         CASE WHEN raw_value IS NULL THEN NULL WHEN vt IS NULL THEN 'value: invalid UTF-8'
              WHEN v_kind IS NULL THEN 'value: malformed JSON or repeated field name'
              WHEN v_kind = 'NULL' THEN NULL
              WHEN v_kind <> 'OBJECT' THEN 'value: not a JSON object'
              WHEN i_val IS NULL THEN 'value: messageIndex is not an INT'
              WHEN n_val IS NULL THEN 'value: toCompleteAt is not an INT' END AS v_error
  FROM ints),
decoded AS (
  SELECT topic, "partition", "offset", raw_key, raw_value, timestamp,
         CAST(regexp_extract(topic, '([0-9])$', 1) AS INTEGER) AS source,
         CASE WHEN k_state = 'bad' THEN 'rejected_key' WHEN v_state = 'bad' THEN 'rejected_value'
              WHEN k_state = 'null' THEN 'dropped_key' WHEN v_state = 'null' THEN 'dropped_value' ELSE 'good' END AS outcome,
         CASE WHEN k_state = 'bad' THEN k_error WHEN v_state = 'bad' THEN v_error END AS error,
         CASE WHEN k_kind = 'VARCHAR' THEN json_extract_string(kt, '$') ELSE trim(kt, E' \t\n\r') END AS dkey,
         i_val, n_val
  FROM states),
good AS (
  SELECT topic, "partition", "offset", dkey AS key, source, epoch_ms(timestamp) AS arrival_ms,
         i_val AS message_index, n_val AS to_complete_at, (timestamp, topic, "partition", "offset") AS ord
  FROM decoded WHERE outcome = 'good'),
counts AS (SELECT key, count(*) AS n FROM good GROUP BY key)
SELECT key, CAST(n AS BIGINT) AS est_records FROM counts WHERE n >= (SELECT count(*) FROM good) * 0.0075
