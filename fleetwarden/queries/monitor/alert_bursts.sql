-- uses: setting_transitions
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY server ORDER BY ts) + INTERVAL 15 MINUTE AS is_new
    FROM setting_transitions WHERE action = 'ALERT'
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server ORDER BY ts) AS burst FROM marked
)
SELECT server, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS n_alerts, count(DISTINCT domain) AS n_domains
FROM numbered GROUP BY server, burst
