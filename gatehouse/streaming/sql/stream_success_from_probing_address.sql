SELECT success.msg_offset, success.user_id, ip_text, success.login_time,
    count(*) AS n_failures, count(DISTINCT failure.user_id) AS n_other_users
FROM accepted_messages AS success JOIN accepted_messages AS failure USING (ip_text)
WHERE success.login_successful AND NOT failure.login_successful
    AND failure.user_id != success.user_id
    AND failure.login_time < success.login_time
    AND failure.login_time >= success.login_time - INTERVAL 30 MINUTES
GROUP BY ALL
