SELECT r.account_name, r.path, t.path AS transcript_path, epoch_us(t.modified_at) - epoch_us(r.modified_at) AS delay_us
FROM files r
LEFT JOIN (SELECT * FROM files WHERE container = 'transcripts' AND contains(path, '.json')) t
       ON t.account = r.account AND t.stem = r.stem
      AND epoch_us(t.modified_at) - epoch_us(r.modified_at) BETWEEN 0 AND 86400000000
WHERE r.container = 'audio'
QUALIFY row_number() OVER (PARTITION BY r.account_name, r.path ORDER BY t.modified_at, t.path) = 1
