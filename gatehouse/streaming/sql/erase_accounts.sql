WITH keys AS (
    SELECT user_id, login_hour FROM stored_logins
    UNION SELECT user_id, login_hour FROM accepted_messages
),
held AS (
    SELECT 'table' AS store, user_id FROM keys
    UNION ALL SELECT 'quarantine', user_id FROM checked_messages WHERE reject_reason IS NOT NULL
    UNION ALL SELECT 'history', user_id FROM (SELECT DISTINCT * EXCLUDE (row_index) FROM account_attempts)
    UNION ALL SELECT 'history_quarantine', user_id FROM checked_log WHERE user_id IS NULL OR login_time IS NULL
),
requests AS (
    SELECT user_id, true AS is_listed, min(requested_at) AS requested_at
    FROM erasure_requests
    GROUP BY ALL
)
SELECT store, user_id, is_listed IS NOT NULL AS is_erased, requested_at, count(*) AS n_before,
    count(*) - count(is_listed) AS n_after_erasure, count(*) - count(is_listed) AS n_after_replay
FROM held LEFT JOIN requests USING (user_id)
GROUP BY ALL
