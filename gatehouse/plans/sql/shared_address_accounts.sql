WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM private_links)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM sized AS a JOIN sized AS b ON a.ip_text = b.ip_text AND a.user_id < b.user_id
GROUP BY user_a, user_b, a.size, b.size
