-- uses: distinct_entries
SELECT * FROM distinct_entries WHERE kind = 'file' AND ends_with(name, '.php')
