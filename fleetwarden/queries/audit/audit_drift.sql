-- uses: failure_history
SELECT *, CASE WHEN n_before = 0 THEN 'NEW' WHEN n_now = 0 THEN 'FIXED'
               WHEN n_now > n_before THEN 'WORSE' ELSE 'BETTER' END AS change
FROM failure_history WHERE n_before <> n_now
