SELECT * FROM checked_messages WHERE reject_reason IS NULL
