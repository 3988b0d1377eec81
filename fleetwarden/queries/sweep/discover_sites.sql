-- uses: site_configs
SELECT server, site_dir, size_bytes AS config_bytes FROM site_configs
