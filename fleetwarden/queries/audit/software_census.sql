-- uses: judged_lines
SELECT scan_id, split_part(low, ':', 1) AS header,
       translate(split_part(split_part(rest, '/', 1), ' ', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS product,
       regexp_extract(rest, '[0-9]+(\.[0-9]+)*') AS version,
       count(DISTINCT target) AS n_targets
FROM judged_lines
WHERE method = 'HEAD' AND path_ord = 0
  AND regexp_matches(low, '^(server|x-powered-by|x-generator):')
GROUP BY ALL
