WITH decided AS (
    SELECT * FROM folded_verdicts
    QUALIFY row_number() OVER (PARTITION BY account_id, script_id, tag, prompt_id
                               ORDER BY updated_at DESC, verdict_id DESC) = 1 AND answer IN ('yes', 'no')
)
SELECT account_id, a.prompt_id AS old_prompt_id, b.prompt_id AS new_prompt_id, count(*) AS n_pairs,
       count(DISTINCT script_id) AS n_calls,
       count(*) FILTER (a.answer = 'yes' AND b.answer = 'no') AS n_yes_to_no,
       count(*) FILTER (a.answer = 'no' AND b.answer = 'yes') AS n_no_to_yes,
       count(*) FILTER (a.answer = b.answer) / count(*) AS agreement
FROM decided a JOIN decided b USING (account_id, script_id, tag)
WHERE a.prompt_id < b.prompt_id
GROUP BY ALL
