WITH failures AS (
    SELECT *, login_time - lag(login_time) OVER (PARTITION BY user_id ORDER BY login_time) AS pause
    FROM account_attempts
    WHERE NOT login_successful
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES)
        OVER (PARTITION BY user_id ORDER BY login_time) AS burst_no
    FROM failures
),
bursts AS (
    SELECT user_id, min(login_time) AS burst_start, max(login_time) AS burst_end,
        count(*) AS n_failures, count(DISTINCT ip_text) AS n_addresses
    FROM numbered
    GROUP BY user_id, burst_no
    HAVING n_failures >= 5
)
SELECT *, (
    SELECT min(login_time) FROM successful_logins AS login
    WHERE login.user_id = bursts.user_id
        AND login_time BETWEEN burst_start AND burst_end + INTERVAL 5 MINUTES
) AS first_success_at
FROM bursts
