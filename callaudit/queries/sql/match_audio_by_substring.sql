WITH due AS (
    SELECT DISTINCT lower(account_name) AS account, audio_id FROM current_scripts
    WHERE audio_id <> '' AND NOT is_error AND NOT is_audio_archived
)
SELECT account_name, path, min(due.audio_id) AS audio_id, count(*) AS n_matches,
       bool_or(due.audio_id = stem) AS has_stem_match
FROM files JOIN due USING (account)
WHERE container = 'audio' AND contains(path, due.audio_id)
GROUP BY ALL
