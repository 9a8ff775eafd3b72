WITH attempts AS (
    SELECT *,
        count(*) FILTER (login_successful) OVER (PARTITION BY user_id, login_hour) AS n_in_hour,
        count(*) FILTER (login_successful) OVER (PARTITION BY user_id, country) AS n_in_country
    FROM account_attempts
)
SELECT user_id, count(*) AS n_attempts, count(*) FILTER (NOT login_successful) AS n_failed,
    min(login_time) AS first_seen, max(login_time) AS last_seen,
    count(DISTINCT ip_text) AS n_addresses, count(DISTINCT asn) AS n_networks,
    count(DISTINCT user_agent_string) AS n_agents,
    first(login_hour ORDER BY n_in_hour DESC, login_hour) FILTER (login_successful) AS usual_hour,
    first(country ORDER BY n_in_country DESC, country)
        FILTER (login_successful AND country IS NOT NULL) AS usual_country
FROM attempts
GROUP BY user_id
