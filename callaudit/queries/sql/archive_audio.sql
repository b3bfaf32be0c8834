SELECT f.account_name, path, audio_id, coalesce(octet_length(content), 0) AS n_bytes, count(*) AS n_scripts
FROM files f JOIN current_scripts s ON account = lower(s.account_name) AND stem = audio_id
WHERE container = 'audio'
GROUP BY ALL
HAVING bool_or(NOT is_error AND NOT is_audio_archived)
