SELECT msg_offset, {field_columns} FROM decoded_messages
