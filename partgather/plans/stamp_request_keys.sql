-- Receipt per distinct request: its UTC second as key and its total (null as 0).
SELECT DISTINCT request_id, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS key,
       CAST(coalesce(to_complete_at, 0) AS INT) AS to_complete_at
FROM part_requests
