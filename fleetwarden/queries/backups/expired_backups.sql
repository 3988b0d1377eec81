-- uses: backup_files
SELECT * FROM backup_files WHERE age_days > 365
