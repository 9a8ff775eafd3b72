SELECT * EXCLUDE (sent_takeover) FROM marked_logins WHERE n_new > 0
