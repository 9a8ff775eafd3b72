SELECT {clean_columns}
FROM checked_export
WHERE reject_reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, login_hour)
