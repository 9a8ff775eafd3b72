WITH pairs AS (
    SELECT takeover.row_index, takeover.user_id, takeover.login_time, takeover.country,
        {'time': other.login_time, 'index': other.row_index, 'country': other.country} AS attempt,
        other.login_successful AND NOT other.sent_takeover AS by_owner,
        NOT other.login_successful AS has_failed
    FROM account_attempts AS takeover JOIN account_attempts AS other USING (user_id)
    WHERE takeover.sent_takeover
),
nearest AS (
    SELECT row_index, user_id, login_time, country,
        max(attempt) FILTER (by_owner AND attempt.time < login_time) AS previous,
        min(attempt.time) FILTER (by_owner AND attempt.time > login_time) AS next_owner_time,
        count(*) FILTER (
            has_failed AND attempt.time < login_time AND attempt.time >= login_time - INTERVAL 1 DAY
        ) AS failures_24h
    FROM pairs
    GROUP BY row_index, user_id, login_time, country
)
SELECT row_index, user_id, login_time, country, previous.index AS previous_owner_index,
    previous.time AS previous_owner_time, previous.country AS previous_owner_country,
    next_owner_time, failures_24h
FROM nearest
