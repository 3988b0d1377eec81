-- uses: accepted_polls
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'enabled') OVER in_order AS period,
           lead(ts) OVER in_order AS next_ts
    FROM accepted_polls WINDOW in_order AS (PARTITION BY server, domain ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS start_seq, server, domain, min(ts) AS started_at,
       last(next_ts ORDER BY ts, seq) AS ended_at, count(*) AS n_polls,
       (epoch_us(coalesce(ended_at, max(ts))) - epoch_us(started_at)) // 1000000 AS seconds
FROM numbered WHERE status = 'disabled' GROUP BY server, domain, period
