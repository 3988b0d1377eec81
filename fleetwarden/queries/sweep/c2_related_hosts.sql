-- uses: php_files
WITH RECURSIVE named AS (
    SELECT DISTINCT server, path, unnest(regexp_extract_all(
        translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'https?://([a-z0-9.-]+)', 1)) AS host
    FROM php_files
), links AS (
    SELECT DISTINCT a.host, b.host AS next FROM named a JOIN named b USING (server, path)
), reached AS (
    SELECT host, 0 AS distance FROM named JOIN threat_list
        ON kind = 'c2_domain' AND (host = pattern OR ends_with(host, '.' || pattern))
    UNION
    SELECT next, distance + 1 FROM reached JOIN links USING (host)
    WHERE distance < (SELECT count(DISTINCT host) FROM named)
)
SELECT host, distance, count(*) AS n_files, count(DISTINCT server) AS n_servers
FROM (SELECT host, min(distance) AS distance FROM reached GROUP BY host) JOIN named USING (host)
GROUP BY host, distance
