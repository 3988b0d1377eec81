"""Export planning, gap detection and retention for database dumps and site backups."""
