SELECT account_id, period, tag, count(*) AS n_calls, count(*) FILTER (answer = 'yes') AS n_passed,
       count(*) FILTER (answer = 'no') AS n_failed, n_passed / nullif(n_passed + n_failed, 0) AS pass_rate
FROM current_verdicts
GROUP BY account_id, period, tag
