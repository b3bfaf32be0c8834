SELECT script_id, count(*) AS n_verdicts, min(created_at) AS first_at, count(*) >= 45 AS is_complete,
       list(created_at ORDER BY created_at)[45] AS completed_at
FROM verdicts
GROUP BY script_id
