SELECT ip_text, ip_number, count(*) AS n_messages, min(msg_offset) AS first_offset
FROM checked_messages
GROUP BY ALL
