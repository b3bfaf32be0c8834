SELECT verdict_id, script_id, account_id, tag, status, is_enabled, count(*) OVER (PARTITION BY script_id) AS n_verdicts
FROM verdicts
QUALIFY n_verdicts >= 45
