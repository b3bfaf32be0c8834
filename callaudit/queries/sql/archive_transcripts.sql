WITH due AS (
    SELECT DISTINCT lower(account_name) AS account, batch_id,
           regexp_replace(lower(batch_id), '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS folder
    FROM current_scripts
    WHERE NOT is_transcript_archived AND regexp_full_match(batch_id, '[0-9a-fA-F]{32}')
),
matched AS (
    SELECT account_name, path, min(batch_id) AS batch_id,
           '20240201/' || split_part(path, '/', 1) || '/' || file_name AS destination
    FROM files JOIN due USING (account)
    WHERE container = 'transcripts' AND contains(path, folder)
    GROUP BY ALL
),
moved AS (
    SELECT *, if(count(*) OVER (PARTITION BY account_name, destination) > 1, 'Failed', 'Succeeded') AS status
    FROM matched
)
SELECT *, min(status) OVER (PARTITION BY lower(account_name), batch_id) AS batch_status FROM moved
