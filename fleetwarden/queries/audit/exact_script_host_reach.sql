-- The true counts that script_host_reach estimates.
-- uses: script_references
WITH hosted AS (
    SELECT *,
           translate(regexp_extract(url, '://([^/:?]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           translate(regexp_extract_all(target, '://([^/:?]*)', 1)[1],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS own_host
    FROM script_references WHERE regexp_matches(url, '^(?i:http)[sS]?://')
)
SELECT host, count(*) AS n_references,
       count(DISTINCT target) AS n_targets, count(DISTINCT url) AS n_scripts
FROM hosted WHERE host IS DISTINCT FROM own_host GROUP BY host
