-- The IPv4 attack addresses, merged where neighbours differ by at most 16.
WITH steps AS (
    SELECT ip_number, ip_number - lag(ip_number) OVER (ORDER BY ip_number) AS step
    FROM (SELECT DISTINCT ip_number FROM checked_log WHERE ip_version = 4 AND is_attack_ip)
)
SELECT min(ip_number) AS first_number, max(ip_number) AS last_number, list(ip_number) AS listed
FROM (SELECT *, count(*) FILTER (step > 16) OVER (ORDER BY ip_number) AS range_no FROM steps)
GROUP BY range_no
