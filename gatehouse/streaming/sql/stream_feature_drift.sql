-- The baseline's rows are those without a date.
WITH logins AS (
    SELECT login_date, {clean_columns} FROM accepted_messages
    UNION ALL
    SELECT NULL, {clean_columns} FROM checked_log
    WHERE reject_reason IS NULL AND login_date < DATE '2025-04-14'
),
valued AS (
    SELECT login_date,
        unnest(['login_hour', 'country', 'asn', 'user_agent_string', 'device_type', 'browser_name', 'os_name']) AS feature,
        unnest([login_hour::VARCHAR, country, asn::VARCHAR, user_agent_string, device_type, browser_name, os_name]) AS value
    FROM logins
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY login_date, feature) AS share
    FROM (SELECT *, count(*) AS n FROM valued GROUP BY ALL)
),
baseline AS (SELECT * FROM shares WHERE login_date IS NULL)
SELECT live.login_date, live.feature, sum(live.n)::BIGINT AS n_messages,
    sum(if(baseline.n IS NULL, live.n, 0))::BIGINT AS n_unseen,
    -- The baseline's values that a date lacks hold the rest of its shares.
    CASE WHEN EXISTS (FROM baseline) THEN
        round((sum(abs(live.share - coalesce(baseline.share, 0))) + 1 - coalesce(sum(baseline.share), 0)) / 2, 14)
    END AS distance
FROM shares AS live
LEFT JOIN baseline ON live.feature = baseline.feature AND live.value IS NOT DISTINCT FROM baseline.value
WHERE live.login_date IS NOT NULL
GROUP BY 1, 2
