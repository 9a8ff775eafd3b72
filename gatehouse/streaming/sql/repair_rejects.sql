SELECT msg_offset, first_reason, reject_reason AS remaining_reason,
    CASE WHEN reject_reason IS NULL THEN user_id END AS user_id,
    CASE WHEN reject_reason IS NULL THEN login_hour END AS login_hour,
    CASE WHEN reject_reason IS NULL THEN ip_address END AS ip_address
FROM checked_repairs
