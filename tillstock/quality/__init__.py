"""Quality checks for invalid, missing or late feed data that would silently distort the fact table."""
