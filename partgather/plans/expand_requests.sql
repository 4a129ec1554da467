-- One row per request and part number 1..N.
WITH r AS (
  SELECT DISTINCT request_id, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS key,
         CAST(coalesce(to_complete_at, 0) AS INT) AS n
  FROM part_requests)
SELECT request_id, CAST(unnest(generate_series(1, n)) AS INT) AS message_index, key, n AS to_complete_at
FROM r WHERE n >= 1
