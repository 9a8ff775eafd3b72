WITH candidates AS (
    SELECT {clean_columns}, partition_no, msg_offset, sent_at
    FROM checked_partitions
    WHERE reject_reason IS NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY user_id, login_hour, partition_no)
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id, login_hour ORDER BY sent_at DESC, partition_no DESC) = 1
