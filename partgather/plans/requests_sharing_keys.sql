-- Keys shared by two or more requests made in the same second.
WITH r AS (
  SELECT DISTINCT request_id, requested_at, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS key,
         CAST(coalesce(to_complete_at, 0) AS INT) AS n
  FROM part_requests)
SELECT key, CAST(count(*) AS INT) AS n_requests,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       arg_max(request_id, (requested_at, request_id)) AS last_request_id,
       CAST(min(n) AS INT) AS min_total, CAST(max(n) AS INT) AS max_total
FROM r GROUP BY key HAVING count(*) >= 2
