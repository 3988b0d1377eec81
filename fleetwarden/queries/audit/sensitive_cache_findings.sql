-- uses: judged_requests, response_summary
WITH answers AS (
    SELECT *,
           translate(cache_control,
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
    FROM judged_requests LEFT JOIN response_summary USING (capture_id)
    WHERE method = 'HEAD' AND path_class = 'sensitive'
)
SELECT scan_id, target, path_ord, 'cache_sensitive' AS rule,
       if(final_status IN (403, 404), NULL,
          concat_ws(' ', if(contains(low, 'no-store'), NULL, 'no-store'),
                         if(contains(low, 'no-cache'), NULL, 'no-cache'),
                         if(contains(low, 'private'), NULL, 'private'))) AS missing,
       CASE WHEN final_status = 404 THEN 'INFO' WHEN final_status = 403 THEN 'WARN'
            WHEN missing = '' THEN 'PASS' ELSE 'FAIL' END AS severity
FROM answers
