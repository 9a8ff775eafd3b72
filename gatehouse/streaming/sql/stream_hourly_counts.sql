SELECT date_trunc('hour', login_time) AS hour_start, country, count(*) AS n_attempts,
    count(*) FILTER (NOT login_successful) AS n_failed, count(*) FILTER (is_attack_ip) AS n_attack,
    count(*) FILTER (is_account_takeover = 1) AS n_takeovers
FROM accepted_messages
GROUP BY ALL
