-- Backup records of both state tables decoded into aggregates, deletes and rejects.
-- Stored aggregates decode like messages, with a payload object of integer names and string values.
WITH raw AS (
  SELECT topic, "partition", "offset", first(key) AS raw_key, first(value) AS raw_value
  FROM store_records GROUP BY topic, "partition", "offset"),
texts AS (SELECT *, try(decode(raw_key)) AS kt, try(decode(raw_value)) AS vt FROM raw),
typed AS (
  SELECT *,
         CASE WHEN kt IS NOT NULL AND json_valid(kt) THEN json_type(kt) END AS k_kind,
         CASE WHEN vt IS NOT NULL AND json_valid(vt) AND json_type(vt) = 'OBJECT'
              THEN len(json_keys(vt)) = len(list_distinct(json_keys(vt))) ELSE false END AS v_object
  FROM texts),
checked AS (
  SELECT *,
         CASE WHEN v_object THEN CASE WHEN json_type(vt, '$.completedAt') IS NULL OR json_type(vt, '$.completedAt') = 'NULL' THEN 0
              WHEN json_type(vt, '$.completedAt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   AND trunc(json_extract(vt, '$.completedAt')::DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(json_extract(vt, '$.completedAt')::DOUBLE) AS INTEGER)
              WHEN json_type(vt, '$.completedAt') = 'VARCHAR' AND regexp_full_match(json_extract_string(vt, '$.completedAt'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(vt, '$.completedAt') AS INTEGER)
         END END AS done,
         CASE WHEN v_object THEN coalesce(json_type(vt, '$.payload') = 'OBJECT', false) ELSE false END AS p_object
  FROM typed),
entries AS (
  SELECT c.topic, c."partition", c."offset", e.key AS name, e.value AS val, e.type AS typ, e.id
  -- Only well-formed payload objects are listed; other rows iterate an empty object.
  FROM checked c, json_each(CASE WHEN c.p_object THEN json_extract(c.vt, '$.payload') ELSE '{}' END) e
  WHERE c.p_object),
entry_sets AS (
  SELECT topic, "partition", "offset",
         bool_and(typ = 'VARCHAR' AND regexp_full_match(name, '-?[0-9]+') AND TRY_CAST(name AS INTEGER) IS NOT NULL) AS names_ok,
         count(*) = count(DISTINCT name) AS unique_names,
         count(*) AS n,
         '{' || string_agg('"' || TRY_CAST(name AS INTEGER) || '":' || to_json(json_extract_string(val, '$')), ',' ORDER BY id) || '}' AS body
  FROM entries GROUP BY topic, "partition", "offset"),
decoded AS (
  SELECT c.topic, c."partition", c."offset",
         c.k_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AS key_ok,
         CASE WHEN c.k_kind = 'VARCHAR' THEN json_extract_string(c.kt, '$') ELSE trim(c.kt, E' \t\n\r') END AS dkey,
         c.raw_value IS NULL AS is_delete,
         c.raw_value IS NOT NULL AND NOT (c.done IS NOT NULL AND c.p_object
             AND coalesce(s.names_ok, true) AND coalesce(s.unique_names, true)) AS value_bad,
         c.done, coalesce(s.n, 0) AS n, coalesce(s.body, '{}') AS body
  FROM checked c LEFT JOIN entry_sets s USING (topic, "partition", "offset"))
SELECT topic, "partition", "offset", CASE WHEN coalesce(key_ok, false) THEN dkey END AS key, is_delete,
       NOT coalesce(key_ok, false) OR value_bad AS rejected,
       CASE WHEN coalesce(key_ok, false) AND NOT is_delete AND NOT value_bad THEN done END AS completed_at,
       CASE WHEN coalesce(key_ok, false) AND NOT is_delete AND NOT value_bad THEN CAST(n AS INT) END AS n_parts,
       CASE WHEN coalesce(key_ok, false) AND NOT is_delete AND NOT value_bad THEN body END AS payload_json
FROM decoded
