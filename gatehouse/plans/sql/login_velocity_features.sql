WITH attempts AS (
    SELECT row_index, user_id, ip_text, login_time, login_successful FROM account_attempts
),
of_user AS (
    SELECT this.row_index, count(past.row_index) AS user_attempts_24h,
        count(*) FILTER (NOT past.login_successful) AS user_failures_24h,
        count(DISTINCT past.ip_text) AS user_addresses_24h
    FROM attempts AS this LEFT JOIN attempts AS past ON past.user_id = this.user_id
        AND past.login_time >= this.login_time - INTERVAL 24 HOURS AND past.login_time < this.login_time
    GROUP BY ALL
),
of_address AS (
    SELECT this.row_index, count(past.row_index) AS address_attempts_1h,
        count(*) FILTER (NOT past.login_successful) AS address_failures_1h,
        count(DISTINCT past.user_id) AS address_users_1h
    FROM attempts AS this LEFT JOIN attempts AS past ON past.ip_text = this.ip_text
        AND past.login_time >= this.login_time - INTERVAL 1 HOUR AND past.login_time < this.login_time
    WHERE this.ip_text IS NOT NULL
    GROUP BY ALL
),
successes AS (SELECT user_id, login_time FROM attempts WHERE login_successful)
SELECT row_index, this.user_id, this.login_time, of_user.* EXCLUDE (row_index), of_address.* EXCLUDE (row_index),
    epoch_ms(this.login_time) - epoch_ms(successes.login_time) AS ms_since_success
FROM attempts AS this
JOIN of_user USING (row_index)
LEFT JOIN of_address USING (row_index)
ASOF LEFT JOIN successes ON successes.user_id = this.user_id AND successes.login_time < this.login_time
