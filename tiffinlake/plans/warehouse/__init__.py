"""The job that builds the full warehouse, with its SQL definition."""
