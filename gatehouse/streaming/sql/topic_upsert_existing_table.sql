WITH old AS (SELECT user_id, login_hour, ({clean_columns}) AS content FROM stored_logins)
SELECT {clean_columns}, msg_offset,
    CASE
        WHEN old.user_id IS NULL THEN 'inserted'
        WHEN ({clean_columns}) IS DISTINCT FROM content THEN 'updated'
        ELSE 'rewritten'
    END AS change_type
FROM winning_messages LEFT JOIN old USING (user_id, login_hour)
UNION ALL
SELECT {clean_columns}, NULL, 'kept'
FROM stored_logins ANTI JOIN winning_messages USING (user_id, login_hour)
