WITH networks AS (
    SELECT country, asn, count(*) AS n_attempts, count(*) FILTER (is_attack_ip) AS n_attack,
        count(DISTINCT user_id) FILTER (is_attack_ip) AS n_targeted_users
    FROM login_log
    WHERE country IS NOT NULL AND asn IS NOT NULL
    GROUP BY ALL
)
SELECT country, asn,
    row_number() OVER (PARTITION BY country ORDER BY n_attack DESC, asn)::INT AS attack_rank,
    n_attempts, n_attack, n_targeted_users, n_attack / n_attempts AS attack_rate,
    n_attack / sum(n_attack) OVER (PARTITION BY country) AS country_share
FROM networks
WHERE n_attack > 0
QUALIFY attack_rank <= 5
