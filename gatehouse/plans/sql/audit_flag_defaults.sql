SELECT login_successful, is_attack_ip, is_account_takeover,
    login_successful IS NOT false AS login_successful_filled,
    is_attack_ip IS true AS is_attack_ip_filled,
    is_account_takeover IS NOT false AS is_account_takeover_filled,
    count(*) AS n_messages, min(msg_offset) AS first_offset
FROM decoded_messages
GROUP BY ALL
