SELECT * FROM checked_log WHERE user_id IS NOT NULL AND ip_version IS NOT NULL
