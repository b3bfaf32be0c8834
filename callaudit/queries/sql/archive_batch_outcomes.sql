WITH due AS (
    SELECT DISTINCT lower(account_name) AS account, batch_id FROM current_scripts
    WHERE NOT is_transcript_archived AND batch_id IS NOT NULL
),
matched AS (
    SELECT account, min(batch_id) AS batch_id,
           count(*) OVER (PARTITION BY account_name, split_part(path, '/', 1), file_name) AS n_claims
    FROM files JOIN due USING (account)
    WHERE container = 'transcripts' AND regexp_full_match(batch_id, '[0-9a-fA-F]{32}')
      AND contains(path, regexp_replace(lower(batch_id), '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5'))
    GROUP BY account, account_name, path, file_name
)
SELECT account AS account_name, batch_id,
       CASE WHEN max(n_claims) = 1 THEN 'Succeeded' WHEN max(n_claims) > 1 THEN 'Failed' ELSE '' END AS batch_status
FROM due LEFT JOIN matched USING (account, batch_id)
GROUP BY ALL
