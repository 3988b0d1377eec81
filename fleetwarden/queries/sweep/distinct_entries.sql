-- The inventory without repeats, with each entry's folder and name.
SELECT DISTINCT *,
       regexp_extract(path, '(?s)^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
FROM file_entries
