SELECT container, account_name,
       CASE WHEN contains(file_name, '.') THEN lower(split_part(file_name, '.', -1)) ELSE '' END AS extension,
       count(*) AS n_files,
       count(*) FILTER (contains(path, '.json')) AS n_json,
       sum(coalesce(strlen(body), 0) + coalesce(octet_length(content), 0))::BIGINT AS n_bytes,
       min(modified_at) AS oldest_at,
       max(modified_at) AS newest_at
FROM files
GROUP BY ALL
