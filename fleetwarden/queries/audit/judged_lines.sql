-- The header lines that answer each judged request; one row of nulls for a request without any.
-- uses: judged_requests, header_lines
SELECT * FROM judged_requests LEFT JOIN header_lines USING (capture_id)
