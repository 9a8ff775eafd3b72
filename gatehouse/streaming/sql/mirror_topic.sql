SELECT msg_offset, msg_key, msg_value, topic, partition_no, sent_at, timestamp_type
FROM login_messages
