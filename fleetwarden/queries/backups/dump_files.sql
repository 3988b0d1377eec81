-- uses: distinct_entries
SELECT server, platform, path, size_bytes, mtime, left(name, -4) AS stem,
       if(platform = 'windows',
          translate(stem, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          stem) AS compared_as
FROM distinct_entries JOIN fleet_servers USING (server)
WHERE kind = 'file' AND path = dump_dir || '/' || name
  AND if(platform = 'windows', regexp_matches(name, '\.[sS][qQ][lL]$'), ends_with(name, '.sql'))
