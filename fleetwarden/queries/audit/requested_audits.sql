-- One row per scan and website, from its latest request.
SELECT scan_id, base AS target, extra_paths, server
FROM (SELECT *, if(ends_with(target, '/'), left(target, -1), target) AS base FROM scan_targets)
WHERE base <> ''
QUALIFY row_number() OVER (PARTITION BY scan_id, base ORDER BY request_id DESC) = 1
