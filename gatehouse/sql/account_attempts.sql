SELECT * FROM checked_log WHERE user_id IS NOT NULL AND login_time IS NOT NULL
