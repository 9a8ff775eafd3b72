WITH keys AS (
    SELECT user_id, login_hour, count(*) AS n_messages,
        count(DISTINCT other.login_date) > 1 AS is_multi_day,
        bool_or(winner.login_time < other.login_time) AS is_stale,
        bool_or(other.sent_takeover AND NOT winner.sent_takeover) AS hides_takeover
    FROM accepted_messages AS winner JOIN accepted_messages AS other USING (user_id, login_hour)
    WHERE winner.msg_offset IN (SELECT msg_offset FROM winning_messages)
    GROUP BY user_id, login_hour
)
SELECT login_hour, sum(n_messages)::BIGINT AS n_messages, count(*) AS n_keys,
    sum(n_messages - 1)::BIGINT AS n_overwritten,
    count(*) FILTER (is_multi_day) AS n_multi_day_keys,
    count(*) FILTER (is_stale) AS n_stale_keys,
    count(*) FILTER (hides_takeover) AS n_hidden_takeovers
FROM keys
GROUP BY ALL
