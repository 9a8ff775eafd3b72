SELECT first_number, last_number,
    arg_min(ip_text, ip_number) AS first_ip, arg_max(ip_text, ip_number) AS last_ip,
    max(len(listed)) AS n_attack_addresses,
    count(*) FILTER (is_attack_ip) AS n_attack_rows, count(*) FILTER (NOT is_attack_ip) AS n_other_rows
FROM attack_ranges JOIN checked_log ON ip_number BETWEEN first_number AND last_number
WHERE ip_version = 4
GROUP BY ALL
