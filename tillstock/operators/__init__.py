"""DataFrame operators shared by several jobs, all designed to handle heavy key skew."""
