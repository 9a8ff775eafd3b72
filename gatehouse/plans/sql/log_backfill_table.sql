SELECT {clean_columns}, row_index
FROM checked_log
WHERE reject_reason IS NULL
QUALIFY row_index = max(row_index) OVER (PARTITION BY user_id, login_hour)
