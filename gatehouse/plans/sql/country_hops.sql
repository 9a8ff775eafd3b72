WITH located AS (
    SELECT row_index, user_id, login_time, upper(country) AS country
    FROM successful_logins
    WHERE regexp_full_match(country, '[A-Za-z]{2}')
)
SELECT *, lag(row_index) OVER account AS previous_index,
    lag(country) OVER account AS previous_country,
    epoch_ms(login_time) - epoch_ms(lag(login_time) OVER account) AS gap_ms
FROM located
WINDOW account AS (PARTITION BY user_id ORDER BY login_time, row_index)
QUALIFY country != previous_country AND gap_ms <= 7200000
