-- Gathering split requests again: per key, requests, last and largest totals.
WITH r AS (
  SELECT DISTINCT request_id, requested_at, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS key,
         CAST(coalesce(to_complete_at, 0) AS INT) AS n
  FROM part_requests)
SELECT key, CAST(count(*) AS INT) AS n_requests, CAST(arg_max(n, (requested_at, request_id)) AS INT) AS completed_at,
       CAST(max(n) AS INT) AS n_parts, arg_max(n, (requested_at, request_id)) = max(n) AS is_complete
FROM r WHERE n >= 1 GROUP BY key
