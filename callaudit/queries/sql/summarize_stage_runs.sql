SELECT account_name, component_name, run_date, count(*) AS n_attempts, count(*) FILTER (is_last) AS n_items,
       count(*) FILTER (is_last AND failed) AS n_failed_items,
       if(n_failed_items > 0, 'Failed', 'Succeeded') AS run_status
FROM (
    SELECT *, (logged_at AT TIME ZONE 'UTC')::DATE AS run_date,
           row_number() OVER (PARTITION BY account_name, component_name, run_date, item_id, file_name
                              ORDER BY logged_at DESC, failed) = 1 AS is_last
    FROM attempts
)
GROUP BY account_name, component_name, run_date
