SELECT account_name, component_name, item_id, file_name, count(*) AS n_failures, min(logged_at) AS first_failed_at,
       max(logged_at) AS last_failed_at, first(details ORDER BY logged_at DESC, details DESC) AS details
FROM attempts f
WHERE failed AND NOT EXISTS (
    SELECT 1 FROM attempts s
    WHERE NOT s.failed AND s.logged_at >= f.logged_at AND s.account_name = f.account_name
      AND s.component_name = f.component_name AND s.item_id = f.item_id AND s.file_name = f.file_name
)
GROUP BY account_name, component_name, item_id, file_name
