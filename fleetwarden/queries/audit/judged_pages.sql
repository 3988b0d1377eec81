-- The judged GET requests whose body is long enough to be a page.
-- uses: judged_requests, latest_captures
SELECT r.scan_id, r.target, path_ord, capture_id, body,
       translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low_body
FROM judged_requests r JOIN latest_captures USING (capture_id)
WHERE r.method = 'GET' AND length(body) >= 500
