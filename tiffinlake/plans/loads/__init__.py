"""Jobs that run the incremental loads, with their SQL definitions."""
