"""Driver and dispatch jobs, with their SQL definitions."""
