SELECT msg_offset, {clean_columns} FROM checked_messages
