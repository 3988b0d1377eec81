-- Each disabled period with the first alert that the streaming monitor raises in it.
-- uses: accepted_polls, on_time_transitions
WITH ended AS (
    SELECT *, min(ts) FILTER (status = 'enabled') OVER later AS ended_at,
           count(*) FILTER (status = 'enabled') OVER later AS period,
           seq IN (SELECT seq FROM on_time_transitions WHERE action = 'ALERT') AS is_alert
    FROM accepted_polls
    WINDOW later AS (PARTITION BY server, domain ORDER BY ts DESC, seq DESC)
), periods AS (
    SELECT first(seq ORDER BY ts, seq) AS start_seq, server, domain, min(ts) AS started_at, ended_at,
           count(*) AS n_polls,
           CASE WHEN first(is_alert ORDER BY ts, seq) THEN 'AT_ONCE'
                WHEN bool_or(is_alert) THEN 'DELAYED' ELSE 'NOT_RAISED' END AS outcome,
           min(ts) FILTER (is_alert) AS alerted_at
    FROM ended WHERE status = 'disabled' GROUP BY server, domain, period, ended_at
)
SELECT *, (epoch_us(alerted_at) - epoch_us(started_at)) // 1000000 AS delay_seconds FROM periods
