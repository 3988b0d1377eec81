-- The last capture of each request.
SELECT * FROM http_captures
QUALIFY row_number() OVER (PARTITION BY scan_id, target, method, url ORDER BY capture_id DESC) = 1
