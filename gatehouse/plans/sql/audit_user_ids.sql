SELECT decoded.user_id, checked.user_id AS user_number,
    count(*) AS n_messages, min(msg_offset) AS first_offset
FROM decoded_messages AS decoded JOIN checked_messages AS checked USING (msg_offset)
GROUP BY ALL
