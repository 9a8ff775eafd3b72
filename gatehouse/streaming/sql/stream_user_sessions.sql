WITH paused AS (
    SELECT *, login_time - lag(login_time) OVER (PARTITION BY user_id ORDER BY login_time) AS pause
    FROM accepted_messages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY login_time) AS session_no
    FROM paused
)
SELECT user_id, min(login_time) AS session_start, max(login_time) AS session_end,
    count(*) AS n_attempts, count(*) FILTER (NOT login_successful) AS n_failed,
    bool_or(is_attack_ip) AS any_attack
FROM numbered
GROUP BY user_id, session_no
