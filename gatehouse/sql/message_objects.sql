-- Each message with its payload as JSON, or null if that is not a well-formed object.
SELECT * EXCLUDE (payload), CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
FROM (SELECT *, decode(msg_value, 'replace') AS payload FROM login_messages)
