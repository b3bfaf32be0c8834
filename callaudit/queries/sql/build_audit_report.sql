SELECT row_number() OVER (
    ORDER BY script_id,
             md5(concat_ws(':', coalesce(strlen(account_name), -1), strlen(tag), coalesce(strlen(is_unauth_tag::text), -1),
                           coalesce(strlen(category), -1), coalesce(strlen(source), -1), coalesce(strlen(criticality), -1),
                           coalesce(strlen(question), -1), coalesce(strlen(criteria), -1),
                           coalesce(strlen(verification_type), -1), account_name, tag, is_unauth_tag::text, category,
                           source, criticality, question, criteria, verification_type)),
             is_unauthenticated NULLS FIRST, status, summary
) AS serial_no, *, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS executed_at
FROM (
    SELECT DISTINCT script_id, account_name, tag, is_unauthenticated, is_unauth_tag, category, source, criticality,
           question, criteria, verification_type, status, summary
    FROM worded_verdicts JOIN current_calls USING (script_id)
    WHERE is_unauthenticated IS NULL OR is_unauthenticated = is_unauth_tag
)
