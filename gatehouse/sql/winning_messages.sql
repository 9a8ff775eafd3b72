-- The last-arrived message of each user and hour of the day.
SELECT {clean_columns}, msg_offset
FROM accepted_messages
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY user_id, login_hour)
