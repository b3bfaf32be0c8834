WITH weeks AS (
    SELECT account_id, tag, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start,
           count(*) AS n, count(*) FILTER (answer = 'yes') AS passed
    FROM current_verdicts WHERE answer IN ('yes', 'no') GROUP BY ALL
)
SELECT w.account_id, w.tag, w.week_start, w.n AS n_decided, w.passed / w.n AS pass_rate,
       coalesce(sum(p.n), 0)::BIGINT AS n_prior, sum(p.passed) / sum(p.n) AS prior_rate,
       w.n >= 3 AND n_prior >= 3 AND 4 * w.passed * n_prior < 3 * sum(p.passed) * w.n AS is_drop
FROM weeks w
LEFT JOIN weeks p ON p.account_id = w.account_id AND p.tag = w.tag AND w.week_start - p.week_start BETWEEN 1 AND 28
GROUP BY w.account_id, w.tag, w.week_start, w.n, w.passed
