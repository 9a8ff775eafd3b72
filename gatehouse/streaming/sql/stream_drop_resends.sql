SELECT msg_offset, sent_at, row_index, user_id, login_hour
FROM checked_messages
WHERE msg_value IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY msg_value)
