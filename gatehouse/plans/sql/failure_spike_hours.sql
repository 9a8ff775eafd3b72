WITH failures AS (
    SELECT country, user_id, asn, date_trunc('hour', login_time) AS hour_start,
        count(asn) OVER (PARTITION BY country, hour_start, asn) AS n_from_network
    FROM checked_log
    WHERE NOT login_successful AND country IS NOT NULL AND login_time IS NOT NULL
),
hours AS (
    SELECT country, hour_start, count(*) AS n_failures, count(DISTINCT user_id) AS n_users,
        first(asn ORDER BY n_from_network DESC, asn) AS top_asn
    FROM failures
    GROUP BY country, hour_start
),
compared AS (
    SELECT *, (
        SELECT count(*) FROM failures AS past
        WHERE past.country = hours.country AND past.hour_start < hours.hour_start
            AND past.hour_start >= hours.hour_start - INTERVAL 168 HOURS
    ) AS n_past
    FROM hours
    WHERE n_failures >= 10
)
SELECT country, hour_start, n_failures, n_past / 168 AS baseline, n_users, top_asn
FROM compared
WHERE n_failures * 168 > n_past * 10
    AND hour_start - INTERVAL 168 HOURS >= (SELECT date_trunc('hour', min(login_time)) FROM checked_log)
