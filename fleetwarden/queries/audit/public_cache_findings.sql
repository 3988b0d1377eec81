-- uses: judged_requests, response_summary
SELECT scan_id, target, path_ord, 'cache_public' AS rule, cache_control,
       if(cache_control IS NULL, 'WARN', 'PASS') AS severity
FROM judged_requests LEFT JOIN response_summary USING (capture_id)
WHERE method = 'HEAD' AND path_class = 'public'
