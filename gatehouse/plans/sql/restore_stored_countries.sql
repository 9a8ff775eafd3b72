WITH votes AS (
    SELECT ip_number // 256 AS subnet, upper(country) AS found, count(*) AS n_agreeing
    FROM checked_log
    WHERE ip_version = 4 AND regexp_full_match(country, '[A-Za-z]{2}')
    GROUP BY ALL
),
chosen AS (
    SELECT *, sum(n_agreeing) OVER (PARTITION BY subnet)::BIGINT AS n_evidence
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY subnet ORDER BY n_agreeing DESC, found) = 1
)
SELECT user_id, login_hour, country AS old_country, coalesce(found, country) AS country,
    coalesce(n_evidence, 0) AS n_evidence, coalesce(n_agreeing, 0) AS n_agreeing
FROM stored_logins LEFT JOIN chosen ON subnet = (ip_address + 4294967296) % 4294967296 // 256
WHERE country IS NULL OR country = '"NaN"'
