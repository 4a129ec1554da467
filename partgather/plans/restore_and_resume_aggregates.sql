-- Stored aggregates resumed with the good records that arrived after each key's snapshot.
WITH s_raw AS (
  SELECT topic, "partition", "offset", first(key) AS raw_key, first(value) AS raw_value, first(timestamp) AS timestamp
  FROM store_records GROUP BY topic, "partition", "offset"),
s_texts AS (SELECT *, try(decode(raw_key)) AS kt, try(decode(raw_value)) AS vt FROM s_raw),
s_typed AS (
  SELECT *,
         CASE WHEN kt IS NOT NULL AND json_valid(kt) THEN json_type(kt) END AS k_kind,
         CASE WHEN vt IS NOT NULL AND json_valid(vt) AND json_type(vt) = 'OBJECT'
              THEN len(json_keys(vt)) = len(list_distinct(json_keys(vt))) ELSE false END AS v_object
  FROM s_texts),
s_checked AS (
  SELECT *,
         CASE WHEN v_object THEN CASE WHEN json_type(vt, '$.completedAt') IS NULL OR json_type(vt, '$.completedAt') = 'NULL' THEN 0
              WHEN json_type(vt, '$.completedAt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   AND trunc(json_extract(vt, '$.completedAt')::DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(json_extract(vt, '$.completedAt')::DOUBLE) AS INTEGER)
              WHEN json_type(vt, '$.completedAt') = 'VARCHAR' AND regexp_full_match(json_extract_string(vt, '$.completedAt'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(vt, '$.completedAt') AS INTEGER)
         END END AS done,
         CASE WHEN v_object THEN coalesce(json_type(vt, '$.payload') = 'OBJECT', false) ELSE false END AS p_object
  FROM s_typed),
s_entries AS (
  SELECT c.topic, c."partition", c."offset", e.key AS name, e.value AS val, e.type AS typ, e.id
  -- Only well-formed payload objects are listed; other rows iterate an empty object.
  FROM s_checked c, json_each(CASE WHEN c.p_object THEN json_extract(c.vt, '$.payload') ELSE '{}' END) e
  WHERE c.p_object),
s_entry_sets AS (
  SELECT topic, "partition", "offset",
         bool_and(typ = 'VARCHAR' AND regexp_full_match(name, '-?[0-9]+') AND TRY_CAST(name AS INTEGER) IS NOT NULL) AS names_ok,
         count(*) = count(DISTINCT name) AS unique_names,
         count(*) AS n,
         '{' || string_agg('"' || TRY_CAST(name AS INTEGER) || '":' || to_json(json_extract_string(val, '$')), ',' ORDER BY id) || '}' AS body
  FROM s_entries GROUP BY topic, "partition", "offset"),
s_decoded AS (
  SELECT c.topic, c."partition", c."offset",
         c.k_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AS key_ok,
         CASE WHEN c.k_kind = 'VARCHAR' THEN json_extract_string(c.kt, '$') ELSE trim(c.kt, E' \t\n\r') END AS dkey,
         c.raw_value IS NULL AS is_delete, c.timestamp,
         c.raw_value IS NOT NULL AND NOT (c.done IS NOT NULL AND c.p_object
             AND coalesce(s.names_ok, true) AND coalesce(s.unique_names, true)) AS value_bad,
         c.done, coalesce(s.n, 0) AS n, coalesce(s.body, '{}') AS body
  FROM s_checked c LEFT JOIN s_entry_sets s USING (topic, "partition", "offset")),
s_valid AS (SELECT * FROM s_decoded WHERE coalesce(key_ok, false) AND NOT value_bad),
s_ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, dkey ORDER BY "offset" DESC) AS rk FROM s_valid),
snap AS (
  SELECT topic, "partition", "offset", dkey AS key, done AS snap_total, timestamp AS snap_ts
  FROM s_ranked WHERE rk = 1 AND NOT is_delete AND topic = 'parts-gather-agg-changelog'),
stored_parts AS (
  SELECT s.key, CAST(e.name AS INTEGER) AS message_index,
         row_number() OVER (PARTITION BY s.key ORDER BY e.id) - 1 AS pos, json_extract_string(e.val, '$') AS stored_value
  FROM snap s JOIN s_entries e USING (topic, "partition", "offset")),
raw AS (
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
  SELECT dkey AS key, timestamp, epoch_ms(timestamp) AS arrival_ms, i_val AS message_index, n_val AS to_complete_at,
         (timestamp, topic, "partition", "offset") AS ord
  FROM decoded WHERE outcome = 'good'),
fresh AS (
  SELECT g.* FROM good g LEFT JOIN snap s ON s.key = g.key WHERE s.snap_ts IS NULL OR g.timestamp > s.snap_ts),
new_parts AS (
  SELECT key, message_index, min(ord) AS first_ord, max(ord) AS last_ord,
         arg_max(arrival_ms, ord) AS ms, arg_max(to_complete_at, ord) AS tc
  FROM fresh GROUP BY key, message_index),
merged AS (
  SELECT coalesce(sp.key, np.key) AS key, coalesce(sp.message_index, np.message_index) AS message_index,
         coalesce(CAST(np.ms AS VARCHAR), sp.stored_value) AS value, sp.pos, np.first_ord, np.last_ord, np.tc
  FROM stored_parts sp FULL OUTER JOIN new_parts np ON sp.key = np.key AND sp.message_index = np.message_index),
per_key AS (
  SELECT key, arg_max(tc, last_ord) AS new_total, count(*) AS n_parts,
         '{' || string_agg('"' || message_index || '":' || to_json(value), ',' ORDER BY pos IS NULL, pos, first_ord) || '}' AS payload_json
  FROM merged GROUP BY key),
resumed AS (
  SELECT coalesce(p.key, s.key) AS key, CAST(coalesce(p.new_total, s.snap_total) AS INT) AS completed_at,
         CAST(coalesce(p.n_parts, 0) AS INT) AS n_parts, coalesce(p.payload_json, '{}') AS payload_json
  FROM per_key p FULL OUTER JOIN snap s ON s.key = p.key)
SELECT key, completed_at, n_parts, payload_json, completed_at = n_parts AS is_complete FROM resumed
