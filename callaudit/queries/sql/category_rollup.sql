SELECT (3 - bit_count(grouping(account_id, category, period)))::INT AS level, account_id, category, period,
       count(DISTINCT script_id) AS n_calls, count(*) AS n_verdicts, count(*) FILTER (answer = 'yes') AS n_passed,
       count(*) FILTER (answer = 'no') AS n_failed, n_passed / nullif(n_passed + n_failed, 0) AS pass_rate
FROM (
    SELECT *, (
        SELECT coalesce(min(category), 'unknown') FROM scenarios s
        WHERE s.account_id = v.account_id AND s.scenario_id = v.scenario_id
    ) AS category
    FROM current_verdicts v
)
GROUP BY ROLLUP (account_id, category, period)
HAVING n_verdicts > 0
