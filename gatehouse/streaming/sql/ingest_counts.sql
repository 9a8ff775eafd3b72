SELECT outcome, count(msg_offset) AS n_rows,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM unnest(['seen', 'accepted', 'bad_user_id', 'bad_timestamp', 'bad_ip']) AS outcomes (outcome)
LEFT JOIN checked_messages ON outcome IN ('seen', coalesce(reject_reason, 'accepted'))
GROUP BY outcome
