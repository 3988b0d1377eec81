-- uses: setting_status
SELECT seq, server, domain, ts, status FROM setting_status WHERE status IS NOT NULL
