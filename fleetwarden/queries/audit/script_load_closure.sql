-- uses: script_references, latest_captures, quoted_scripts
WITH RECURSIVE fetched AS (
    SELECT scan_id, target, url, capture_id, ok,
           count(*) OVER (PARTITION BY scan_id, target) AS longest_chain
    FROM latest_captures WHERE method = 'GET'
), reached AS (
    SELECT scan_id, target, url, 1 AS depth FROM script_references
    UNION
    SELECT scan_id, target, q.url, depth + 1
    FROM reached JOIN fetched USING (scan_id, target, url) JOIN quoted_scripts q USING (capture_id)
    WHERE depth <= longest_chain
)
SELECT scan_id, target, url, min(depth) AS depth, coalesce(bool_or(ok), false) AS captured
FROM reached LEFT JOIN fetched USING (scan_id, target, url)
GROUP BY scan_id, target, url
