SELECT row_number() OVER (ORDER BY script_id, account_name NULLS FIRST, tag, is_unauth_tag NULLS FIRST,
                          category NULLS FIRST, source NULLS FIRST, criticality NULLS FIRST, question NULLS FIRST,
                          criteria NULLS FIRST, verification_type NULLS FIRST, status, summary) AS serial_no, *
FROM (
    SELECT DISTINCT script_id, account_name, tag, is_unauthenticated, is_unauth_tag, category, source, criticality,
           question, criteria, verification_type, status, summary
    FROM worded_verdicts JOIN current_calls USING (script_id)
    WHERE (is_unauthenticated IS NULL OR is_unauthenticated = is_unauth_tag)
      AND script_id IN (SELECT script_id FROM verdicts GROUP BY ALL HAVING count(*) >= 45)
)
