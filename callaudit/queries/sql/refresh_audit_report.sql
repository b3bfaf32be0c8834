WITH earlier_calls AS (
    SELECT * FROM ranked_calls WHERE redacted_at < TIMESTAMPTZ '2023-12-01 00:00:00+00'
    QUALIFY age = min(age) OVER (PARTITION BY script_id)
),
both_runs AS (
    SELECT v.*, is_unauthenticated, TIMESTAMPTZ '2023-12-01 00:00:00+00' AS run_time
    FROM worded_verdicts v JOIN earlier_calls USING (script_id)
    WHERE answered_at < run_time AND (is_unauthenticated IS NULL OR is_unauthenticated = is_unauth_tag)
    UNION ALL
    SELECT v.*, is_unauthenticated, TIMESTAMPTZ '2024-02-01 00:00:00+00'
    FROM worded_verdicts v JOIN current_calls USING (script_id)
    WHERE call_period >= '202311'
),
merged AS (
    SELECT script_id, account_name, tag, is_unauthenticated, is_unauth_tag, category, source, criticality,
           question, criteria, verification_type, status, summary, max(run_time) AS executed_at
    FROM (SELECT *, first_value(is_unauthenticated) OVER (PARTITION BY script_id ORDER BY run_time) AS flag FROM both_runs)
    WHERE flag IS NULL OR flag = is_unauth_tag
    GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY script_id,
             md5(concat_ws(':', coalesce(strlen(account_name), -1), strlen(tag), coalesce(strlen(is_unauth_tag::text), -1),
                           coalesce(strlen(category), -1), coalesce(strlen(source), -1), coalesce(strlen(criticality), -1),
                           coalesce(strlen(question), -1), coalesce(strlen(criteria), -1),
                           coalesce(strlen(verification_type), -1), account_name, tag, is_unauth_tag::text, category,
                           source, criticality, question, criteria, verification_type)),
             is_unauthenticated NULLS FIRST, status, summary
) AS serial_no, *
FROM merged
