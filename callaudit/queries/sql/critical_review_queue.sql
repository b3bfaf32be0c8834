WITH failures AS (
    SELECT *, EXISTS (
        SELECT 1 FROM scenarios s
        WHERE s.account_id = v.account_id AND s.scenario_id = v.scenario_id AND lower(trim(criticality, ' ')) = 'critical'
    ) AS is_critical
    FROM current_verdicts v WHERE answer = 'no'
),
calls AS (
    SELECT account_id, script_id, count(*) FILTER (is_critical) AS n_critical_failed, count(*) AS n_failed,
           list(tag ORDER BY tag) FILTER (is_critical) AS critical_tags
    FROM failures GROUP BY ALL HAVING n_critical_failed > 0
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY n_critical_failed DESC, n_failed DESC, script_id))::INT AS rank_no,
       script_id, n_critical_failed, n_failed, critical_tags
FROM calls
QUALIFY rank_no <= 20
