-- Stored completed table merged with the changelog: the latest change per key decides.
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
s_winners AS (
  SELECT topic, dkey AS key, arg_max(is_delete, "offset") AS gone, arg_max(done, "offset") AS completed_at,
         arg_max(body, "offset") AS body
  FROM s_valid GROUP BY topic, dkey),
target AS (
  SELECT key, completed_at, body AS payload_json FROM s_winners
  WHERE NOT gone AND topic = 'parts-gather-done-changelog'),
msgs AS (
  SELECT DISTINCT seq, key, arrival_ms, message_index, to_complete_at FROM part_messages WHERE key IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key, message_index ORDER BY seq) = 1 AS INT) AS is_new FROM msgs),
running AS (
  SELECT seq, key, to_complete_at,
         row_number() OVER w AS version, sum(is_new) OVER w AS n_parts
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)),
steps AS (
  SELECT *, to_complete_at = n_parts AS done,
         coalesce(lag(to_complete_at = n_parts) OVER (PARTITION BY key ORDER BY seq), false) AS was_done
  FROM running),
changes AS (
  SELECT seq, key, version, CASE WHEN done THEN 'upsert' ELSE 'delete' END AS op,
         CASE WHEN done THEN to_complete_at END AS completed_at
  FROM steps WHERE done OR was_done),
upsert_parts AS (
  SELECT c.seq AS change_seq, m.message_index, min(m.seq) AS first_seq, arg_max(m.arrival_ms, m.seq) AS ms
  FROM changes c JOIN msgs m ON m.key = c.key AND m.seq <= c.seq
  WHERE c.op = 'upsert'
  GROUP BY c.seq, m.message_index),
payloads AS (
  SELECT change_seq, '{' || string_agg('"' || message_index || '":"' || ms || '"', ',' ORDER BY first_seq) || '}' AS payload_json
  FROM upsert_parts GROUP BY change_seq),
last_change AS (SELECT key, max(seq) AS seq FROM changes GROUP BY key),
final AS (
  SELECT c.key, c.op, c.completed_at, p.payload_json
  FROM changes c JOIN last_change l ON l.key = c.key AND l.seq = c.seq
  LEFT JOIN payloads p ON p.change_seq = c.seq)
SELECT key, completed_at, payload_json, 'store' AS origin FROM target WHERE key NOT IN (SELECT key FROM last_change)
UNION ALL
SELECT key, completed_at, payload_json, 'changelog' AS origin FROM final WHERE op = 'upsert'
