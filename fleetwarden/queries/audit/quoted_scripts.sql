-- The script addresses in the body of every latest capture, as written and resolved.
-- uses: latest_captures
WITH found AS (
    SELECT capture_id, target, regexp_extract_all(
        body, '[sS][rR][cC]=[''"]([^''"\n]*\.[jJ][sS][^''"\n]*)[''"]', 1) AS sources
    FROM latest_captures
), numbered AS (
    SELECT *, unnest(sources) AS src, generate_subscripts(sources, 1) - 1 AS ord FROM found
)
SELECT capture_id, ord::INT AS ord, src,
       translate(src, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low_src,
       CASE WHEN starts_with(src, '//') THEN 'https:' || src
            WHEN starts_with(src, '/') THEN target || src ELSE src END AS url
FROM numbered
