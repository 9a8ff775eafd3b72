"""Models trained on the login log."""
