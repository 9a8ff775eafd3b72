-- The accounts that succeeded at each address which is no public gateway.
SELECT user_id, ip_text
FROM (SELECT DISTINCT user_id, ip_text FROM addressed_attempts WHERE login_successful)
QUALIFY count(*) OVER (PARTITION BY ip_text) <= 50
