SELECT ip_text, login_date, count(*) AS n_attempts,
    count(*) FILTER (NOT login_successful) AS n_failed, count(DISTINCT user_id) AS n_users,
    coalesce(list(DISTINCT user_id ORDER BY user_id) FILTER (login_successful), []) AS entered_users,
    bool_or(is_attack_ip) AS already_flagged
FROM addressed_attempts
WHERE login_time IS NOT NULL
GROUP BY ip_text, login_date
HAVING n_users >= 10 AND n_failed * 5 >= n_attempts * 4
