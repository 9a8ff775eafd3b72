-- The typed records of the CSV lines that are neither headers, empty nor broken.
WITH pieces AS (
    SELECT line_id, line_text,
        regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),') AS pieces
    FROM login_csv_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'index,Login Timestamp,')
),
cells AS (
    SELECT line_id,
        [
            nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
            FOR piece IN pieces
        ] AS cell
    FROM pieces
    WHERE len(pieces) <= 16 AND array_to_string(pieces, '') = line_text || ','
)
SELECT line_id,
    try_cast(regexp_extract(cell[1], '^[+-]?[0-9]+$') AS INT) AS row_index,
    cell[2] AS login_timestamp,
    try_cast(regexp_extract(cell[3], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(cell[4], '^[0-9eE.+-]+$') AS DOUBLE) AS round_trip_ms,
    cell[5] AS ip_text,
    cell[6] AS country,
    cell[7] AS region_name,
    cell[8] AS city,
    try_cast(regexp_extract(cell[9], '^[+-]?[0-9]+$') AS INT) AS asn,
    cell[10] AS user_agent_string,
    cell[11] AS browser_and_version,
    cell[12] AS os_and_version,
    cell[13] AS device_type,
    CASE lower(cell[14]) WHEN 'true' THEN true WHEN 'false' THEN false END AS login_successful,
    CASE lower(cell[15]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_attack_ip,
    CASE lower(cell[16]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_account_takeover
FROM cells
