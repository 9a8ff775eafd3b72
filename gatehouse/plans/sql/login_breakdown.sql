SELECT grouping(country, device_type, browser_name)::INT AS totalled_mask,
    country, device_type, browser_name, count(*) AS n_attempts, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (NOT login_successful) AS n_failed, count(*) FILTER (is_attack_ip) AS n_attack
FROM checked_log
GROUP BY CUBE (country, device_type, browser_name)
HAVING n_attempts > 0
