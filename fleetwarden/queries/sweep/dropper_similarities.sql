-- Every pair of a PHP file and a known dropper that is similar enough, found by comparing all.
-- uses: php_files, dropper_files
WITH words AS (
    SELECT server, path, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT *, regexp_extract_all(content, '[A-Za-z0-9_]+') AS words FROM php_files)
), runs AS (
    SELECT DISTINCT server, path,
           word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS run
    FROM words WINDOW in_order AS (PARTITION BY server, path ORDER BY position)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY server, path) AS size FROM runs WHERE run IS NOT NULL
)
SELECT c.server, c.path, d.server AS dropper_server, d.path AS dropper_path,
       count(*) / (c.size + d.size - count(*)) AS similarity
FROM (SELECT * FROM members ANTI JOIN dropper_files USING (server, path)) c
JOIN (SELECT * FROM members SEMI JOIN dropper_files USING (server, path)) d USING (run)
GROUP BY c.server, c.path, c.size, d.server, d.path, d.size
HAVING 10 * count(*) >= 7 * (c.size + d.size - count(*))
