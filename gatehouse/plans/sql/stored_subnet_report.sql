SELECT concat_ws('.', number // 16777216, number // 65536 % 256, number // 256 % 256, '0/24') AS subnet,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT number) AS n_addresses,
    count(DISTINCT number) FILTER (is_attack_ip) AS n_attack_addresses,
    count(*) FILTER (coalesce(is_account_takeover, 1) = 1) AS n_takeovers
FROM (SELECT *, (ip_address + 4294967296) % 4294967296 AS number FROM stored_logins)
WHERE number IS NOT NULL
GROUP BY ALL
