SELECT account_name, component_name, item_id, file_name, min(logged_at) AS started_at,
       count(*) FILTER (failed) AS n_failures, min(logged_at) FILTER (NOT failed) AS recovered_at,
       epoch_us(recovered_at) - epoch_us(started_at) AS recovery_us
FROM (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY account_name, component_name, item_id, file_name ORDER BY logged_at, failed DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM attempts
)
GROUP BY account_name, component_name, item_id, file_name, successes_before
HAVING n_failures > 0
