-- uses: php_files
WITH verdicts AS (
    SELECT server, path, malicious FROM file_reviews WHERE malicious IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY server, path ORDER BY reviewed_at DESC, review_id DESC) = 1
), held AS (
    SELECT malicious,
           unnest(list_distinct(regexp_extract_all(content, '''[^''\n]*''|[A-Za-z0-9_]+\(')))
               AS signature
    FROM php_files JOIN verdicts USING (server, path)
), proposed AS (
    SELECT signature, split_part(signature, '.', 1) AS opening,
           array_to_string([regexp_escape(s) FOR s IN string_split(signature, '.')], '[^\n]')
               AS regex
    FROM held WHERE length(signature) >= 8
    GROUP BY signature HAVING 2 * count(*) FILTER (malicious) > count(*)
)
SELECT signature, count(*) FILTER (malicious) AS n_malicious,
       count(*) FILTER (NOT malicious) AS n_harmless,
       count(*) FILTER (malicious IS NULL) AS n_unreviewed, count(DISTINCT server) AS n_servers
FROM (FROM php_files LEFT JOIN verdicts USING (server, path))
JOIN proposed ON CASE WHEN NOT contains(content, opening) THEN false
                      WHEN opening = signature THEN content IS NOT NULL
                      ELSE regexp_matches(content, regex) END
GROUP BY signature
