SELECT s.account_id,
       CASE WHEN is_error THEN 'error'
            WHEN NOT is_redacted THEN 'awaiting_redaction'
            WHEN (is_agent_redacted AND is_customer_redacted) IS NOT TRUE THEN 'redaction_lost'
            WHEN NOT is_evaluated THEN 'awaiting_evaluation'
            WHEN is_evaluated IS NULL THEN 'state_unknown'
            WHEN answered IS NULL THEN 'verdicts_lost'
            ELSE 'done' END AS stage,
       count(*) AS n_calls, min(s.created_at) AS oldest_at
FROM current_scripts s
LEFT JOIN current_calls USING (script_id)
LEFT JOIN (SELECT DISTINCT script_id, true AS answered FROM verdicts WHERE is_enabled) USING (script_id)
GROUP BY ALL
