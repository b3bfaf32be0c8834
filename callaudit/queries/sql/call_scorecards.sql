SELECT account_id, script_id, count(*) AS n_questions, count(*) FILTER (answer = 'yes') AS n_passed,
       count(*) FILTER (answer = 'no') AS n_failed,
       count(*) FILTER (answer = 'no' AND is_critical) AS n_critical_failed,
       n_passed / nullif(n_passed + n_failed, 0) AS score
FROM (
    SELECT v.account_id, script_id, verdict_id, answer,
           bool_or(lower(trim(criticality, ' ')) = 'critical') AS is_critical
    FROM current_verdicts v JOIN scenarios USING (account_id, scenario_id) JOIN current_calls USING (script_id)
    WHERE is_unauthenticated IS NULL OR is_unauthenticated = is_unauth_tag
    GROUP BY ALL
)
GROUP BY account_id, script_id
