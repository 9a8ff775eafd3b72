WITH visits AS (
    SELECT user_id, login_date AS visit_date, min(n_earlier) = 0 AS is_first
    FROM successful_logins
    GROUP BY ALL
)
SELECT login_date,
    count(DISTINCT user_id) FILTER (visit_date = login_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visit_date > login_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(*) FILTER (visit_date = login_date AND is_first) AS new_users
FROM (SELECT DISTINCT login_date FROM successful_logins)
JOIN visits ON visit_date BETWEEN login_date - 27 AND login_date
GROUP BY login_date
