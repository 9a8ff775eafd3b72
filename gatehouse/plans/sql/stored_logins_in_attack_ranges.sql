SELECT user_id, login_hour, ip_number, first_number, last_number,
    list_contains(listed, ip_number) AS is_listed_address,
    login_successful IS NOT false AND is_attack_ip IS NOT true AS needs_review
FROM (SELECT *, (ip_address + 4294967296) % 4294967296 AS ip_number FROM stored_logins)
JOIN attack_ranges ON ip_number BETWEEN first_number AND last_number
