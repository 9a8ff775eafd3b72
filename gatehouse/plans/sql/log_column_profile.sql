WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS n_equal
    FROM login_log UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            login_timestamp, ip_text, country, region_name, city,
            user_agent_string, browser_and_version, os_and_version, device_type
        )
    )
)
SELECT column_name, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value IN ('', '-')) AS n_placeholder,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
    count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
    first(value ORDER BY n_equal DESC, value) AS top_value, nullif(max(n_equal), 0) AS top_count
FROM cells
GROUP BY ALL
