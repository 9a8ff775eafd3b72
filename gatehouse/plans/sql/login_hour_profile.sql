SELECT isodow(login_time)::INT AS day_of_week, login_hour,
    count(*) AS n_attempts, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (NOT login_successful) AS n_failed, count(*) FILTER (is_attack_ip) AS n_attack,
    count(*) FILTER (is_account_takeover = 1) AS n_takeovers,
    count(*) FILTER (sent_takeover) AS n_confirmed_takeovers, n_failed / n_attempts AS failure_rate
FROM checked_log
WHERE login_time IS NOT NULL
GROUP BY day_of_week, login_hour
