SELECT account_id, script_id,
       min(status) FILTER (tag = 'call_is_recorded') AS call_is_recorded,
       min(status) FILTER (tag = 'full_name') AS full_name,
       min(status) FILTER (tag = 'date_of_birth') AS date_of_birth,
       min(status) FILTER (tag = 'your_consent') AS your_consent,
       min(status) FILTER (tag = 'ticket_number') AS ticket_number,
       min(status) FILTER (tag = 'cannot_share_details') AS cannot_share_details,
       count(*) FILTER (tag NOT IN ('call_is_recorded', 'full_name', 'date_of_birth', 'your_consent', 'ticket_number',
                                    'cannot_share_details')) AS n_other
FROM current_verdicts
GROUP BY ALL
