SELECT user_id, any_value(n_stored_hours) AS n_stored_hours, count(row_index) AS n_failures,
    count(*) FILTER (is_attack_ip) AS n_attack, max(login_time) AS last_attempt_at
FROM (SELECT user_id, count(*) AS n_stored_hours FROM stored_logins GROUP BY ALL)
LEFT JOIN checked_log USING (user_id)
GROUP BY user_id
HAVING count(*) FILTER (login_successful) = 0
