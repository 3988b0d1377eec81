-- uses: header_lines
SELECT capture_id, line_no,
       (count(*) FILTER (is_status) OVER (PARTITION BY capture_id ORDER BY line_no))::INT AS hop,
       line,
       CASE WHEN NOT is_status AND contains(line, ':') THEN split_part(low, ':', 1) END AS name,
       CASE WHEN NOT is_status AND contains(line, ':') THEN rest END AS value
FROM (SELECT *, starts_with(low, 'http/') AS is_status FROM header_lines WHERE line <> '')
