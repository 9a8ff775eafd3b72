WITH winners AS (
    SELECT * FROM csv_records
    WHERE row_index IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY row_index)
)
SELECT row_index, user_id, login_timestamp, login_successful, is_attack_ip, is_account_takeover,
    'kept' AS change_type
FROM login_log ANTI JOIN winners USING (row_index)
UNION ALL
SELECT row_index, new.user_id, new.login_timestamp,
    new.login_successful, new.is_attack_ip, new.is_account_takeover,
    CASE
        WHEN old.row_index IS NULL THEN 'inserted'
        WHEN (new.login_successful, new.is_attack_ip, new.is_account_takeover)
            IS DISTINCT FROM (old.login_successful, old.is_attack_ip, old.is_account_takeover)
        THEN 'relabelled'
        ELSE 'rewritten'
    END
FROM winners AS new LEFT JOIN login_log AS old USING (row_index)
