WITH changes AS (
    SELECT *, ({clean_columns}) IS DISTINCT FROM lag(({clean_columns})) OVER arrival AS is_change
    FROM accepted_messages
    WINDOW arrival AS (PARTITION BY user_id, login_hour ORDER BY msg_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER arrival AS version_no
    FROM changes
    WINDOW arrival AS (PARTITION BY user_id, login_hour ORDER BY msg_offset)
)
SELECT {clean_columns}, version_no, min(msg_offset) AS from_offset,
    lead(from_offset) OVER (PARTITION BY user_id, login_hour ORDER BY version_no) AS to_offset,
    count(*) AS n_messages
FROM numbered
GROUP BY {clean_columns}, version_no
