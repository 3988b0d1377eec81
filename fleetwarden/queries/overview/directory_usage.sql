-- uses: distinct_entries
WITH placed AS (
    SELECT *, unnest([array_to_string(names[:n], '/') FOR n IN range(1, len(names))]) AS dir
    FROM (SELECT server, size_bytes, mtime, string_split(path, '/') AS names
          FROM distinct_entries WHERE kind = 'file')
)
SELECT server, dir, count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(mtime) AS newest_mtime
FROM placed WHERE dir <> '' GROUP BY server, dir
