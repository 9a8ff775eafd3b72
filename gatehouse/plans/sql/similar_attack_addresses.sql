WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY ip_text) AS size
    FROM (SELECT DISTINCT ip_text, user_id FROM addressed_attempts WHERE NOT login_successful)
    QUALIFY size >= 5
)
SELECT a.ip_text AS ip_a, b.ip_text AS ip_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.ip_text < b.ip_text
GROUP BY ip_a, ip_b, a.size, b.size
HAVING similarity >= 0.5
