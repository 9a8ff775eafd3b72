WITH numbered AS (
    SELECT *, ip_text = lag(ip_text) OVER arrival AS repeats_address,
        count(*) FILTER (login_successful) OVER arrival - login_successful::INT AS streak_no
    FROM accepted_messages
    WINDOW arrival AS (PARTITION BY user_id ORDER BY msg_offset)
)
SELECT max(msg_offset) AS msg_offset, user_id, count(*) - 1 AS n_failures,
    min(msg_offset) AS first_failure_offset,
    bool_or(login_successful AND repeats_address) AS same_address
FROM numbered
GROUP BY user_id, streak_no
HAVING bool_or(login_successful) AND n_failures >= 3
