-- The changes that a live monitor sees, which drops a poll if a later reading arrived before it.
-- uses: accepted_polls
WITH on_time AS (
    SELECT * FROM accepted_polls
    QUALIFY ts = max(ts) OVER (PARTITION BY server, domain ORDER BY seq)
)
SELECT seq, server, domain, ts,
       lag(status, 1, 'unknown') OVER (PARTITION BY server, domain ORDER BY seq) AS prev_status,
       status, if(status = 'disabled', 'ALERT', 'RESOLVED') AS action
FROM on_time
QUALIFY (status = 'disabled') <> (prev_status = 'disabled')
