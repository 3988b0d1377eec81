-- uses: accepted_polls, setting_status
WITH pauses AS (
    SELECT server, domain, ts AS gap_start,
           lead(ts) OVER (PARTITION BY server, domain ORDER BY ts, seq) AS gap_end,
           coalesce(gap_end, TIMESTAMPTZ '2026-04-20 00:00:00+00') AS until
    FROM accepted_polls
)
SELECT server, domain, gap_start, gap_end,
       (epoch_us(until) - epoch_us(gap_start)) // 1000000 AS seconds,
       (SELECT count(*) FROM setting_status r
        WHERE r.server = p.server AND r.domain = p.domain AND status IS NULL
          AND ts > gap_start AND ts < until) AS n_rejected
FROM pauses p WHERE until > gap_start + INTERVAL 30 MINUTE
