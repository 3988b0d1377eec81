-- Who is told about each domain, and from which address.
SELECT server, domain, recipient,
       coalesce(min(sender) FILTER (sender <> ''), 'monitor@' || domain) AS sender
FROM watchlist WHERE recipient <> '' GROUP BY server, domain, recipient
