-- Successful logins with the number of their account's earlier ones.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_time, row_index) - 1 AS n_earlier
FROM account_attempts
WHERE login_successful
