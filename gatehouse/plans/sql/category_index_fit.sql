SELECT * FROM dictionaries
