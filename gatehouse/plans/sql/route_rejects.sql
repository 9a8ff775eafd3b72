SELECT msg_offset, sent_at, reject_reason, msg_value
FROM checked_messages
WHERE reject_reason IS NOT NULL
