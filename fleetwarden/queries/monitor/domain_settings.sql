-- uses: hosting_snapshot
SELECT w.server, domain, dom_id, asp_dot_net AS raw_value
FROM watchlist w
LEFT JOIN hosting_snapshot s ON s.server = w.server AND name = domain AND link = 'BOTH'
QUALIFY row_number() OVER (PARTITION BY w.server, domain ORDER BY dom_id DESC) = 1
