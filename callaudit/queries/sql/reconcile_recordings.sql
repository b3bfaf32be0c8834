WITH sightings AS (
    SELECT account, stem, container, path FROM files
    WHERE container = 'audio' OR (container = 'transcripts' AND contains(path, '.json'))
    UNION ALL
    SELECT DISTINCT lower(account_name), audio_id, 'scripts', script_id FROM scripts
)
SELECT account AS account_name, stem AS audio_id,
       count(*) FILTER (container = 'audio') AS n_recordings,
       count(*) FILTER (container = 'transcripts') AS n_transcripts,
       count(*) FILTER (container = 'scripts') AS n_scripts,
       CASE WHEN n_scripts > 0 THEN 'ingested'
            WHEN n_transcripts > 0 THEN 'awaiting_ingestion'
            ELSE 'awaiting_transcription' END AS state
FROM sightings
GROUP BY account, stem
