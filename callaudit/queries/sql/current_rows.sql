WITH files AS (
    SELECT *,
           lower(account_name) AS account,
           split_part(path, '/', -1) AS file_name,
           split_part(split_part(path, '/', -1), '.', 1) AS stem
    FROM (SELECT DISTINCT * FROM landing_files)
),
current_scripts AS (
    SELECT * FROM scripts
    QUALIFY row_number() OVER (
        PARTITION BY script_id
        ORDER BY created_at DESC, account_id DESC, account_name DESC, batch_id DESC, audio_id DESC, agent_text DESC,
                 customer_text DESC, is_error DESC, details DESC, is_unauthenticated DESC, is_redacted DESC,
                 is_audio_archived DESC, is_transcript_archived DESC, period DESC) = 1
),
ranked_calls AS (
    SELECT *, row_number() OVER (
        PARTITION BY script_id
        ORDER BY redacted_at DESC, account_id DESC, agent_text DESC, customer_text DESC, is_agent_redacted DESC,
                 is_customer_redacted DESC, is_unauthenticated DESC, is_evaluated DESC, created_at DESC,
                 period DESC) AS age
    FROM redacted_calls
),
current_calls AS (SELECT * FROM ranked_calls WHERE age = 1),
folded_verdicts AS (
    SELECT * REPLACE (lower(trim(tag, ' ')) AS tag), lower(trim(status, ' ')) AS answer FROM verdicts WHERE is_enabled
),
current_verdicts AS (
    SELECT * FROM folded_verdicts
    QUALIFY row_number() OVER (PARTITION BY account_id, script_id, tag ORDER BY updated_at DESC, verdict_id DESC) = 1
),
worded_verdicts AS (
    SELECT v.script_id, a.account_name, s.tag, s.is_unauth_tag, s.category, s.source, s.criticality, s.question,
           s.criteria, s.verification_type, v.status, v.summary, v.created_at AS answered_at, v.period AS call_period
    FROM verdicts v
    JOIN scenarios s USING (account_id, scenario_id)
    JOIN accounts a USING (account_id)
    WHERE v.is_enabled AND v.prompt_id IN (SELECT prompt_id FROM prompts)
),
attempts AS (
    SELECT * REPLACE (lower(account_name) AS account_name, lower(component_name) AS component_name),
           status <> 'Succeeded' AS failed
    FROM (SELECT DISTINCT * FROM step_outcomes)
)
