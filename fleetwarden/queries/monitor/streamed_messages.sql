-- The outbox of the streaming monitor, without ids.
-- uses: on_time_transitions, subscribers
SELECT seq, recipient, server, domain, action, sender,
       format('{}: ASP.NET {} on {} [{}]', action, if(action = 'ALERT', 'disabled', 're-enabled'),
              domain, server) AS subject
FROM on_time_transitions JOIN subscribers USING (server, domain)
