WITH counted AS (
    SELECT *, login_successful AND NOT sent_takeover AS is_owner,
        count(*) FILTER (NOT login_successful) OVER (
            PARTITION BY user_id ORDER BY epoch_ms(login_time)
            RANGE BETWEEN 900000 PRECEDING AND 1 PRECEDING
        ) AS n_recent
    FROM account_attempts
)
SELECT max_failures, count(row_index) AS n_refused,
    count(*) FILTER (is_attack_ip) AS n_attacks_refused,
    count(*) FILTER (sent_takeover) AS n_takeovers_stopped,
    count(*) FILTER (is_owner) AS n_owner_logins_refused,
    count(DISTINCT user_id) FILTER (is_owner) AS n_owners_locked_out
FROM (VALUES (3), (5), (10), (20)) AS limits(max_failures)
LEFT JOIN counted ON n_recent >= max_failures
GROUP BY max_failures
