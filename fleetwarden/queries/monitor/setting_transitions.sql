-- uses: accepted_polls
SELECT seq, server, domain, ts,
       lag(status, 1, 'unknown') OVER (PARTITION BY server, domain ORDER BY ts, seq) AS prev_status,
       status, if(status = 'disabled', 'ALERT', 'RESOLVED') AS action
FROM accepted_polls
QUALIFY (status = 'disabled') <> (prev_status = 'disabled')
