SELECT account_id, side, count(DISTINCT script_id) AS n_calls, count(*) AS n_requests, sum(size)::BIGINT AS n_words,
       max(size) AS max_words, count(*) FILTER (size > 3000) AS n_oversize
FROM (
    SELECT *, len(regexp_extract_all(
        if(side = 'agent', agent_text, customer_text) || ' ' || prompt_text, '[^\t-\r\x85\p{Z}]+')) AS size
    FROM current_calls
    JOIN (
        SELECT DISTINCT account_id, prompt_id, lower(trim(verification_type, ' ')) AS side, prompt_text
        FROM prompts WHERE is_enabled
    ) USING (account_id)
    WHERE is_agent_redacted AND is_customer_redacted AND NOT is_evaluated AND side IN ('agent', 'customer')
)
GROUP BY ALL
