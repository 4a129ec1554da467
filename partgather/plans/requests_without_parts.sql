-- Requests whose logged total is null, zero or negative.
SELECT DISTINCT request_id, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS key, to_complete_at
FROM part_requests WHERE to_complete_at IS NULL OR to_complete_at <= 0
