-- The sixteen raw fields of each message.
WITH field_values AS (
    SELECT msg_offset, partition_no, sent_at, msg_value,
        object -> '$.index' AS row_index,
        object -> '$."Login Timestamp"' AS login_timestamp,
        object -> '$."User ID"' AS user_id,
        object -> '$."Round-Trip Time [ms]"' AS round_trip_ms,
        object -> '$."IP Address"' AS ip_text,
        object -> '$.Country' AS country,
        object -> '$.Region' AS region_name,
        object -> '$.City' AS city,
        object -> '$.ASN' AS asn,
        object -> '$."User Agent String"' AS user_agent_string,
        object -> '$."Browser Name and Version"' AS browser_and_version,
        object -> '$."OS Name and Version"' AS os_and_version,
        object -> '$."Device Type"' AS device_type,
        object -> '$."Login Successful"' AS login_successful,
        object -> '$."Is Attack IP"' AS is_attack_ip,
        object -> '$."Is Account Takeover"' AS is_account_takeover,
        -- DuckDB would write such a number out in full.
        nullif(regexp_extract(object, '"User ID": ?(-?[0-9.]+E[0-9]+)', 1), '') AS exponent_id
    FROM message_objects
),
typed AS (
    SELECT msg_offset, partition_no, sent_at, msg_value, exponent_id,
        try_cast(regexp_extract(COLUMNS('^(row_index|asn)$'), '^-?[0-9]+$') AS INT) AS "\0",
        CASE COLUMNS('^(login_successful|is_.*)$')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false
        END AS "\0",
        [
            CASE WHEN value::VARCHAR = 'NaN' THEN '"NaN"' ELSE value ->> '$' END
            FOR value IN [COLUMNS('^(login_timestamp|user_.*|round_.*|ip_text|c.*y|.*_name|.*_version|.*_type)$')]
        ][1] AS "\0"
    FROM field_values
)
SELECT * EXCLUDE (exponent_id)
    REPLACE (CASE WHEN user_id IS NOT NULL THEN coalesce(exponent_id, user_id) END AS user_id)
FROM typed
