WITH spellings AS (
    SELECT unnest(['true', 't', 'yes', 'y', '1']) AS word, true AS flag
    UNION ALL
    SELECT unnest(['false', 'f', 'no', 'n', '0']), false
),
typed AS (
    SELECT upload_file, row_no, account_id, u AS cells,
           if(regexp_full_match(u.scenario_id, ' *[0-9]+ *'), try_cast(u.scenario_id AS BIGINT), NULL) AS scenario_id,
           nullif(lower(trim(u.tag, ' ')), '') AS tag,
           lower(replace(replace(replace(u.question, '/', '(or)'), '.', ''), '…', '')) AS question,
           lower(replace(replace(replace(u.criteria, '/', '(or)'), '.', ''), '…', '')) AS criteria,
           (SELECT flag FROM spellings WHERE word = lower(trim(u.is_unauth_tag, ' '))) AS is_unauth_tag,
           (SELECT flag FROM spellings WHERE word = lower(trim(u.is_enabled, ' '))) AS is_enabled,
           if(regexp_full_match(u.created_at, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *'),
              try_strptime(trim(u.created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AT TIME ZONE 'UTC', NULL) AS created_at
    FROM rubric_uploads u
),
judged AS (
    SELECT *, CASE
        WHEN scenario_id IS NULL OR tag IS NULL
          OR (is_unauth_tag IS NULL AND trim(cells.is_unauth_tag, ' ') <> '')
          OR (is_enabled IS NULL AND trim(cells.is_enabled, ' ') <> '')
          OR (created_at IS NULL AND trim(cells.created_at, ' ') <> '') THEN 'rejected'
        WHEN tag IN (SELECT lower(trim(tag, ' ')) FROM evaluation_tags) THEN 'skipped'
        ELSE 'added' END AS outcome
    FROM typed
),
new_tags AS (
    SELECT tag, outcome,
           (SELECT coalesce(max(tag_id), 0) FROM evaluation_tags)
               + row_number() OVER (ORDER BY min(scenario_id), tag) AS tag_id,
           count(*) FILTER (lower(account_name) = 'standardcallaudit') > 0 AS is_standard
    FROM judged LEFT JOIN accounts USING (account_id)
    WHERE outcome = 'added'
    GROUP BY tag, outcome
)
SELECT upload_file, row_no, outcome, scenario_id, tag, question, criteria, is_unauth_tag, is_enabled, created_at,
       tag_id, is_standard
FROM judged LEFT JOIN new_tags USING (tag, outcome)
