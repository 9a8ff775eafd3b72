WITH attempts AS (
    SELECT * EXCLUDE (row_index), min(row_index) AS row_index, count(*) AS n_copies
    FROM account_attempts
    GROUP BY ALL
)
SELECT login_date, count(*) AS n_attempts, count(DISTINCT user_id) AS n_users,
    min(row_index) AS first_index, max(row_index) AS last_index,
    sum(n_copies - 1)::BIGINT AS n_repeats_dropped
FROM attempts
GROUP BY ALL
