SELECT verdict_id, account_id, period, outcome, script_id, tag,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM (
    SELECT *, CASE answer WHEN 'yes' THEN 'passed' WHEN 'no' THEN 'failed' ELSE 'undecided' END AS outcome
    FROM current_verdicts
)
WINDOW stratum AS (PARTITION BY account_id, period, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256('review:' || verdict_id)) <= 5
