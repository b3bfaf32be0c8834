SELECT verdict_id, account_id, script_id, tag, lag(answer) OVER history AS old_status, answer AS status,
       lag(prompt_id) OVER history AS old_prompt_id, prompt_id, updated_at AS changed_at
FROM folded_verdicts
WINDOW history AS (PARTITION BY account_id, script_id, tag ORDER BY updated_at, verdict_id)
QUALIFY old_status <> answer
