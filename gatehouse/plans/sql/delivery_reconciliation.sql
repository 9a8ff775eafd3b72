SELECT row_index,
    CASE
        WHEN count(logged.row_index) = 0 THEN 'unknown'
        WHEN count(msg_offset) = 0 THEN 'missing'
        WHEN bool_or(sent.user_id IS DISTINCT FROM logged.user_id) THEN 'altered'
        WHEN count(msg_offset) > 1 THEN 'repeated'
    END AS status,
    count(msg_offset) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM login_log AS logged FULL JOIN checked_messages AS sent USING (row_index)
WHERE row_index IS NOT NULL
GROUP BY row_index
HAVING status IS NOT NULL
