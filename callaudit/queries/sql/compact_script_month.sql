SELECT period, account_id, count(*) AS n_rows, count(DISTINCT script_id) AS n_scripts,
       count(*) FILTER (is_error) AS n_errors,
       sum(coalesce(length(agent_text), 0) + coalesce(length(customer_text), 0))::BIGINT AS n_chars
FROM (
    SELECT * FROM scripts
    QUALIFY period <> '202312' OR row_number() OVER (
        PARTITION BY period, script_id
        ORDER BY created_at DESC, account_id DESC, account_name DESC, batch_id DESC, audio_id DESC, agent_text DESC,
                 customer_text DESC, is_error DESC) = 1
)
GROUP BY ALL
