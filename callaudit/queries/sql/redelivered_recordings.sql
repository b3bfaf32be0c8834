SELECT *,
       (row_number() OVER in_order)::INT AS delivery_no,
       first_value(script_id) OVER in_order AS original_script_id,
       count(*) OVER (PARTITION BY account_name, audio_id) AS n_deliveries
FROM (
    SELECT lower(account_name) AS account_name, audio_id, script_id, min(created_at) AS first_created_at
    FROM scripts GROUP BY 1, 2, 3
)
WINDOW in_order AS (PARTITION BY account_name, audio_id ORDER BY first_created_at, script_id)
QUALIFY n_deliveries > 1
