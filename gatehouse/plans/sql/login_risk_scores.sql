WITH features AS (
    SELECT row_index, user_id, n_earlier, unnest(range(5)) AS feature,
        unnest([country, asn::VARCHAR, device_type, browser_name, os_name]) AS value
    FROM successful_logins
),
counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY feature, value) / count(*) OVER (PARTITION BY feature) AS share,
        row_number() OVER (PARTITION BY user_id, feature, value ORDER BY n_earlier) - 1 AS n_same
    FROM features
)
SELECT row_index, user_id, n_earlier,
    product(share * (n_earlier + 1) / (n_same + share)) AS risk_score
FROM counted
GROUP BY row_index, user_id, n_earlier
