WITH logged AS (
    SELECT * FROM checked_log WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, login_hour ORDER BY row_index DESC) = 1
),
compared AS (
    SELECT user_id, login_hour, l.row_index, m.msg_offset, concat_ws(',',
        if(l.ip_address IS DISTINCT FROM m.ip_address, 'ip_address', NULL),
        if(l.country IS DISTINCT FROM m.country, 'country', NULL),
        if(l.asn IS DISTINCT FROM m.asn, 'asn', NULL),
        if(l.user_agent_string IS DISTINCT FROM m.user_agent_string, 'user_agent_string', NULL),
        if(l.device_type IS DISTINCT FROM m.device_type, 'device_type', NULL),
        if(l.login_successful IS DISTINCT FROM m.login_successful, 'login_successful', NULL),
        if(l.is_attack_ip IS DISTINCT FROM m.is_attack_ip, 'is_attack_ip', NULL),
        if(l.is_account_takeover IS DISTINCT FROM m.is_account_takeover, 'is_account_takeover', NULL),
        if(l.browser_name IS DISTINCT FROM m.browser_name, 'browser_name', NULL),
        if(l.os_name IS DISTINCT FROM m.os_name, 'os_name', NULL)
    ) AS unequal
    FROM logged l FULL JOIN winning_messages m USING (user_id, login_hour)
)
SELECT user_id, login_hour,
    CASE
        WHEN msg_offset IS NULL THEN 'only_in_log'
        WHEN row_index IS NULL THEN 'only_in_topic'
        WHEN unequal != '' THEN 'different'
    END AS status,
    if(status = 'different', unequal, NULL) AS different_columns, row_index, msg_offset
FROM compared
WHERE status IS NOT NULL
