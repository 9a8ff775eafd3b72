SELECT login_successful, is_attack_ip, is_account_takeover,
    login_successful::INT AS login_successful_number, is_attack_ip::INT AS is_attack_ip_number,
    is_account_takeover::INT AS is_account_takeover_number,
    count(*) AS n_messages, min(msg_offset) AS first_offset
FROM decoded_messages
GROUP BY ALL
