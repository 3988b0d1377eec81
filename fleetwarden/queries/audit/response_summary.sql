-- uses: header_lines, header_rows
WITH statuses AS (
    SELECT capture_id, count(*) AS n_hops,
           regexp_split_to_array(arg_max(line, line_no), '[ \t]+')[2] AS code
    FROM header_lines WHERE starts_with(low, 'http/') GROUP BY capture_id
), policies AS (
    SELECT capture_id, arg_min(value, line_no) AS cache_control, min(hop) AS cache_hop
    FROM header_rows WHERE name = 'cache-control' GROUP BY capture_id
)
SELECT capture_id, coalesce(n_hops, 0)::INT AS n_hops,
       CASE WHEN regexp_full_match(code, '[0-9]{3}') THEN code::INT END AS final_status,
       cache_control, cache_hop
FROM (SELECT DISTINCT capture_id FROM http_captures)
LEFT JOIN statuses USING (capture_id)
LEFT JOIN policies USING (capture_id)
