WITH cells(table_name, column_name, value) AS (
    SELECT 'accounts', 'account_id', account_id FROM accounts
    UNION ALL SELECT 'accounts', 'account_name', account_name FROM accounts
    UNION ALL SELECT 'evaluation_tags', 'tag_id', tag_id::TEXT FROM evaluation_tags
    UNION ALL SELECT 'scenarios', 'scenario_id', scenario_id::TEXT FROM scenarios
    UNION ALL SELECT 'scenarios', 'account_id', account_id FROM scenarios
    UNION ALL SELECT 'prompts', 'prompt_id', prompt_id::TEXT FROM prompts
    UNION ALL SELECT 'prompts', 'account_id', account_id FROM prompts
    UNION ALL SELECT 'scripts', 'script_id', script_id FROM scripts
    UNION ALL SELECT 'scripts', 'account_id', account_id FROM scripts
    UNION ALL SELECT 'redacted_calls', 'script_id', script_id FROM redacted_calls
    UNION ALL SELECT 'verdicts', 'scenario_id', scenario_id::TEXT FROM verdicts
    UNION ALL SELECT 'verdicts', 'account_id', account_id FROM verdicts
    UNION ALL SELECT 'verdicts', 'prompt_id', prompt_id::TEXT FROM verdicts
    UNION ALL SELECT 'verdicts', 'tag_id', tag_id::TEXT FROM verdicts
    UNION ALL SELECT 'verdicts', 'script_id', script_id FROM verdicts
),
counts AS (SELECT *, table_name || '.' || column_name AS place, count(*) AS n_rows FROM cells GROUP BY ALL),
parents(place, parent) AS (
    VALUES ('scenarios.account_id', 'accounts.account_id'), ('prompts.account_id', 'accounts.account_id'),
           ('scripts.account_id', 'accounts.account_id'), ('verdicts.account_id', 'accounts.account_id'),
           ('verdicts.prompt_id', 'prompts.prompt_id'), ('verdicts.tag_id', 'evaluation_tags.tag_id'),
           ('verdicts.script_id', 'redacted_calls.script_id')
)
SELECT table_name, column_name, 'duplicate' AS rule, value, n_rows FROM counts
WHERE n_rows > 1
  AND place IN ('scripts.script_id', 'redacted_calls.script_id', 'prompts.prompt_id', 'evaluation_tags.tag_id')
UNION ALL
SELECT table_name, column_name, 'null', value, n_rows FROM counts WHERE value IS NULL
UNION ALL
SELECT table_name, column_name, 'orphan', value, n_rows FROM counts child JOIN parents USING (place)
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counts known WHERE known.place = parent AND known.value = child.value)
