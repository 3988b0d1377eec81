-- uses: accepted_polls
SELECT server, domain, status, ts, seq FROM accepted_polls
QUALIFY row_number() OVER (PARTITION BY server, domain ORDER BY ts DESC, seq DESC) = 1
