WITH accounts AS (
    SELECT user_id, list(login_hour) AS used,
        coalesce(list(login_hour) FILTER (
            login_successful IS NOT false AND is_attack_ip IS NOT true AND is_account_takeover = 0
        ), []) AS trusted
    FROM stored_logins
    WHERE login_hour BETWEEN 0 AND 23
    GROUP BY user_id
)
SELECT user_id,
    array_to_string(
        [CASE WHEN h IN trusted THEN 'T' WHEN h IN used THEN 'x' ELSE '.' END FOR h IN range(24)], ''
    ) AS hour_pattern,
    len(used)::INT AS n_hours, len(trusted)::INT AS n_trusted_hours,
    coalesce(
        list_max([list_min([(later - h + 23) % 24 FOR later IN trusted]) FOR h IN trusted]), 24
    ) AS longest_quiet_hours
FROM accounts
