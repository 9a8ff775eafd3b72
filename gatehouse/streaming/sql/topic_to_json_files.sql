SELECT {clean_columns} FROM checked_messages
