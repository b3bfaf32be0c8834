SELECT component_name, window_start, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       n_failed >= 3 AND 4 * n_failed >= n_attempts AS is_outage
FROM (
    SELECT *, to_timestamp((epoch_us(logged_at) // 900000000 - unnest([0, 1, 2, 3])) * 900) AS window_start FROM attempts
)
GROUP BY component_name, window_start
