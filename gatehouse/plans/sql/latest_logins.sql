SELECT * FROM winning_messages
