WITH deciding AS (
    SELECT *, replace(item_id, '-', '') AS batch_id FROM attempts
    WHERE component_name = 'archive'
    QUALIFY row_number() OVER (PARTITION BY account_name, batch_id, file_name
                               ORDER BY logged_at DESC, failed, details DESC) = 1
)
SELECT account_name, batch_id, count(file_name) AS n_files, count(*) FILTER (failed) AS n_failed,
       CASE WHEN n_files = 0 THEN '' WHEN n_failed > 0 THEN 'Failed' ELSE 'Succeeded' END AS status,
       first(details ORDER BY logged_at DESC, file_name DESC) FILTER (failed) AS details
FROM (SELECT DISTINCT lower(account_name) AS account_name, batch_id FROM scripts WHERE batch_id IS NOT NULL)
LEFT JOIN deciding USING (account_name, batch_id)
GROUP BY account_name, batch_id
