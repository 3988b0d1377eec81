"""Independent DuckDB reference implementations of the queries, where expressible in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"

# Reference query for `deduplicated_lines`.
DEDUPLICATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, n, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own
               AS passage
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY n)
), later AS (
    SELECT * FROM windows WHERE regexp_matches(passage, {_WORD})
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, n) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest([n, n + 1, n + 2]) AS n, true AS removed FROM later
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Reference query for the columns of `url_filter_results` up to and including `rule`.
URL_RULE_MATCHES_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

# Reference query for the `quality_filter_results` columns that do not depend on the language model.
TEXT_MEASURES_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, {_WORD})] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split
), windows AS (
    SELECT doc_id, n, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS passage
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY n)
), repeated AS (
    SELECT * FROM windows WHERE passage IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT n) AS n_covered
    FROM (SELECT doc_id, unnest([n, n + 1, n + 2]) AS n FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Reference query for the leading columns of `archived_pages`, excluding the digest.
ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to
FROM payloads
"""

# Reference query for `top_collocations`.
TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, {_LOWER}), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM worded
), counts AS (
    SELECT lang, [w1] AS words, count(*) AS a FROM places GROUP BY ALL
    UNION ALL SELECT lang, [w1, w2], count(*) FROM places WHERE w2 IS NOT NULL GROUP BY ALL
    UNION ALL SELECT lang, [w1, w2, w3], count(*) FROM places WHERE w3 IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND a >= 10
), inner_phrases AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM inner_phrases i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.a >= 50 * c.a)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, rest.a AS r,
           (1000000::HUGEINT * c.a * c.a // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
