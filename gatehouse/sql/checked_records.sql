-- The rows of {records} with their login time, address number, clean columns and reject reason.
-- The flags are defaulted; the columns named sent_... hold them as they came.
WITH texts AS (
    SELECT DISTINCT ip_text,
        regexp_replace(ip_text, '%[^%/]+$', '') AS address,
        regexp_extract(address, '(?:^|:)((?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))$', 1) AS dotted,
        if(dotted = '', address, address[:-len(dotted) - 1] || '0:0') AS undotted,
        string_split(undotted, '::') AS halves,
        [if(half = '', [], string_split(half, ':')) FOR half IN halves] AS parts,
        flatten(parts) AS written
    FROM {records}
),
versions AS (
    SELECT *,
        CASE
            WHEN dotted = ip_text AND dotted != '' THEN 4
            WHEN (len(halves) = 1 AND len(written) = 8 OR len(halves) = 2 AND len(written) < 8)
                AND [part FOR part IN written IF NOT regexp_full_match(part, '[0-9a-fA-F]{1,4}')] = []
            THEN 6
        END AS ip_version,
        parts[1] || ['0' FOR place IN range(8 - len(written))] || coalesce(parts[2], []) AS filled,
        [try_cast('0x' || part AS UHUGEINT) FOR part IN filled] AS numbers,
        [try_cast(part AS BIGINT) FOR part IN string_split(dotted, '.')] AS octets
    FROM texts
),
addresses AS (
    SELECT ip_text, ip_version,
        CASE WHEN ip_version IS NOT NULL THEN
            try_cast(list_reduce(numbers, lambda total, part: total * 65536::UHUGEINT + part) AS BIGINT)
            + coalesce(list_reduce(octets, lambda total, part: total * 256 + part), 0)
        END AS ip_number
    FROM versions
),
parsed AS (
    SELECT * REPLACE (
            try_cast(regexp_extract(user_id::VARCHAR, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS user_id
        ),
        CASE WHEN regexp_full_match(login_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}')
            THEN try_cast(login_timestamp AS TIMESTAMP)
        END AS login_time
    FROM {records} LEFT JOIN addresses USING (ip_text)
)
SELECT * REPLACE (
        coalesce(login_successful, true) AS login_successful,
        coalesce(is_attack_ip, false) AS is_attack_ip,
        coalesce(is_account_takeover, true)::INT AS is_account_takeover
    ),
    login_successful AS sent_successful,
    is_attack_ip AS sent_attack,
    is_account_takeover AS sent_takeover,
    login_time::DATE AS login_date,
    hour(login_time)::INT AS login_hour,
    ((ip_number % 4294967296 + 2147483648) % 4294967296 - 2147483648)::INT AS ip_address,
    if(browser_and_version IS NULL, 'Other', split_part(browser_and_version, ' ', 1)) AS browser_name,
    if(os_and_version IS NULL, 'Other', split_part(os_and_version, ' ', 1)) AS os_name,
    CASE
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN login_time IS NULL THEN 'bad_timestamp'
        WHEN ip_version IS NULL THEN 'bad_ip'
    END AS reject_reason
FROM parsed
