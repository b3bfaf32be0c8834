SELECT account_id, script_id, count(*) AS n_verdicts, count(*) FILTER (is_stale) AS n_stale,
       max(updated_at) FILTER (is_stale) AS last_stale_at,
       script_id IN (
           SELECT script_id FROM current_calls WHERE is_agent_redacted AND is_customer_redacted AND is_evaluated
       ) AS is_requeued
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM prompts p WHERE p.is_enabled AND p.account_id = v.account_id AND p.prompt_id = v.prompt_id
    ) AS is_stale
    FROM current_verdicts v
)
GROUP BY account_id, script_id
HAVING n_stale > 0
