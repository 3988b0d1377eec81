-- The outbox for the whole history, without ids and bodies.
-- uses: setting_transitions, subscribers
SELECT seq, recipient, server, domain, ts, action, sender,
       format('{}: ASP.NET {} on {} [{}]', action, if(action = 'ALERT', 'disabled', 're-enabled'),
              domain, server) AS subject
FROM setting_transitions JOIN subscribers USING (server, domain)
