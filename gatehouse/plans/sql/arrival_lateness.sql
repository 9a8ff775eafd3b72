WITH arrivals AS (
    SELECT user_id,
        epoch_ms(max(login_time) OVER (ORDER BY msg_offset)) - epoch_ms(login_time) AS late_ms
    FROM accepted_messages
)
SELECT allowed_seconds, count(user_id) AS n_late, count(DISTINCT user_id) AS n_late_users,
    n_late / (SELECT nullif(count(*), 0) FROM arrivals) AS late_share
FROM unnest([0, 10, 60, 3600, 86400, 604800]) AS allowances (allowed_seconds)
LEFT JOIN arrivals ON late_ms > allowed_seconds * 1000
GROUP BY allowed_seconds
