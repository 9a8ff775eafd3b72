WITH flags AS (
    SELECT login_date,
        unnest(['login_successful', 'is_attack_ip', 'is_account_takeover']) AS flag,
        unnest([sent_successful, sent_attack, sent_takeover]) AS sent,
        unnest([login_successful, is_attack_ip, is_account_takeover = 1]) AS kept
    FROM accepted_messages
)
SELECT login_date, flag, count(*) FILTER (sent) AS n_true, count(*) FILTER (NOT sent) AS n_false,
    count(*) FILTER (sent IS NULL) AS n_missing,
    avg(sent::INT) AS observed_rate, avg(kept::INT) AS stored_rate
FROM flags
GROUP BY ALL
