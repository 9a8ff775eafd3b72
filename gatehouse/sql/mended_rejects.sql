-- The rejected messages with their timestamp and address reformatted.
WITH stripped AS (
    SELECT decoded.*, checked.reject_reason AS first_reason,
        regexp_replace(decoded.login_timestamp, '^\s+|\s+$', '', 'g') AS stamp,
        regexp_replace(decoded.ip_text, '^\s+|\s+$', '', 'g') AS address
    FROM decoded_messages AS decoded JOIN checked_messages AS checked USING (msg_offset)
    WHERE checked.reject_reason IS NOT NULL
)
SELECT * EXCLUDE (stamp, address) REPLACE (
    CASE WHEN regexp_full_match(stamp, '.{10}[T ].{8}(\.\d+)?')
        THEN stamp[:10] || ' ' || stamp[12:19] || if(len(stamp) = 19, '.000', stamp[20:23])
    END AS login_timestamp,
    CASE
        WHEN address LIKE '[%]' THEN address[2:-2]
        WHEN regexp_full_match(address, '[^:]*:\d+') THEN split_part(address, ':', 1)
        ELSE address
    END AS ip_text
)
FROM stripped
