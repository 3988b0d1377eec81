-- Every piece of every capture's header text, also in lower case, with the text after its colon.
WITH pieces AS (
    SELECT capture_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS line_no
    FROM (SELECT DISTINCT capture_id, string_split(raw_headers, chr(10)) AS pieces
          FROM http_captures)
)
SELECT capture_id, line_no::INT AS line_no,
       regexp_replace(piece, '\r$', '') AS line,
       translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low,
       trim(regexp_replace(line, '^[^:]*:', ''), ' ' || chr(9)) AS rest
FROM pieces
