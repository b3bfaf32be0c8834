WITH pauses AS (
    SELECT *, epoch_us(logged_at)
              - epoch_us(lag(logged_at) OVER (PARTITION BY account_name, component_name ORDER BY logged_at)) AS pause
    FROM attempts
),
runs AS (
    SELECT *, count(*) FILTER (pause > 3600000000)
              OVER (PARTITION BY account_name, component_name ORDER BY logged_at) AS run_no
    FROM pauses
)
SELECT account_name, component_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed
FROM runs
GROUP BY account_name, component_name, run_no
