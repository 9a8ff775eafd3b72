WITH failures AS (
    SELECT ip_text, user_id, time_bucket(INTERVAL 5 MINUTES, login_time) AS slot,
        unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start
    FROM accepted_messages
    WHERE NOT login_successful
)
SELECT ip_text, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS n_failures, count(DISTINCT user_id) AS n_users
FROM failures
GROUP BY ALL
HAVING n_failures >= 5
