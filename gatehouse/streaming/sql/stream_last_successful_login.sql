SELECT {clean_columns}, login_time, msg_offset
FROM accepted_messages
WHERE login_successful
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY login_time DESC, msg_offset) = 1
